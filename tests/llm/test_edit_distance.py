"""Tests for batched one-to-many edit distance checks."""

from time import thread_time
from timeit import repeat

import pytest

from daytally.llm.edit_distance import edit_distance, within_distance, within_distances


@pytest.mark.parametrize(
    "alphabet", ["ab", "abcdefgh \0é\U0001f33f"], ids=["two letters", "many letters"]
)
@pytest.mark.parametrize("length", [0, 1, 2, 31, 63, 64, 65, 128, 129, 400, 1100])
def test_batch_check_is_exact_at_distance_limits(prose, alphabet, length):
    # Synthetic strings, corrupted by replacing random substrings with others of varying length.
    def random_string(count: int) -> str:
        return "".join(prose.choices(alphabet, k=count))

    def corrupt(line: str) -> str:
        for _ in range(prose.randint(0, 4)):
            pos = prose.choice([0, len(line), prose.randint(0, len(line))])
            sizes = [0, 1, 2, length // 7]
            line = (
                line[:pos]
                + random_string(prose.choice(sizes))
                + line[pos + prose.choice(sizes) :]
            )
        return line

    line = random_string(length)
    candidates = [*["z" * (length + 1)] * 4, *(corrupt(line) for _ in range(100))]
    distances = [edit_distance(line, candidate) for candidate in candidates]
    for margin in (-1, 0, 1):
        limits = [0] * 4 + [distance + margin for distance in distances[4:]]
        assert (
            within_distances(line, candidates, limits).tolist()
            == [False] * 4 + [margin >= 0] * 100
        )
    for candidate, distance in zip(candidates[4:14], distances[4:14]):
        limits = [0] * 4 + [distance - 1, distance] * 20
        assert (
            within_distances(line, candidates[:4] + [candidate] * 40, limits)[
                4:
            ].tolist()
            == [False, True] * 20
        )


def test_batch_check_rejects_partial_overlaps_faster_than_pairwise(prose):
    passage = prose.text(60)
    line, *candidates = (
        f"{prose.text(15)} {passage} {prose.text(15)}" for _ in range(400)
    )
    limits = [15 * max(len(line), len(candidate)) // 100 for candidate in candidates]

    def measure_seconds(func) -> float:
        return min(repeat(func, timer=thread_time, number=1, repeat=3))

    pairwise_seconds = measure_seconds(
        lambda: [within_distance(line, *args) for args in zip(candidates, limits)]
    )
    assert (
        measure_seconds(lambda: within_distances(line, candidates, limits))
        < pairwise_seconds / 2
    )
