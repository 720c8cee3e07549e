"""Validation and rewriting of user SQL with Spark's parser, before execution."""

import re
from collections.abc import Callable, Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import SparkSession

from daytally.errors import InvalidArgumentError

# Commands that only describe a query or its tables.
_READ_ONLY_COMMANDS = {
    "ExplainCommand",
    "DescribeRelation",
    "DescribeColumn",
    "DescribeQueryCommand",
}
_TWO_PART_NAME = re.compile(r"`?(\w+)`?\s*\.\s*`?(\w+)`?")


def parse_query(spark: SparkSession, statement: str) -> JavaObject:
    """Return the unresolved logical plan, rejecting commands that would operate on the session catalog."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        return parser.parseQuery(statement.rstrip("; \t\r\n"))
    except ParseException:
        command = parser.parsePlan(statement)
    if command.nodeName() not in _READ_ONLY_COMMANDS:
        raise InvalidArgumentError(
            "Only queries reach the warehouse's tables. To list, define or change tables, use the commands"
            " tables, create, add-column, insert, update, delete, merge, compact or sql --save-as"
        )
    return command


def rename_tables(
    statement: str, plan: JavaObject, get_new_name: Callable[[str, str], str | None]
) -> str:
    """Replace two-part table names where `get_new_name` returns a name. Columns, strings and comments are unchanged."""
    table_offsets = {
        node.origin().startIndex().get()
        for node in _walk_plan(plan)
        if _is_two_part_table(node)
    }

    def replace_match(match: re.Match) -> str:
        return (
            match.start() in table_offsets
            and get_new_name(match[1].lower(), match[2].lower())
        ) or match[0]

    return _TWO_PART_NAME.sub(replace_match, statement)


def _is_two_part_table(node: JavaObject) -> bool:
    return (
        node.nodeName() == "UnresolvedRelation"
        and node.multipartIdentifier().size() == 2
    )


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield every node of a plan, including those in subqueries and common table expressions."""
    yield plan
    for children in (plan.children(), plan.innerChildren()):
        for index in range(children.size()):
            yield from _walk_plan(children.apply(index))
