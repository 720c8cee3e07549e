"""Command-line interface with one subcommand per job, for interactive or scheduled use."""
