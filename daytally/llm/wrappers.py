"""Wrapper induction: union-free regular expressions for a site's pages (Crescenzi, Mecca and Merialdo, 2001).

The initial wrapper is a single page's token stream. Aligning it with another stream generalises it: mismatched text
becomes a slot, tags present on only one side become optional, and recurring tags become a repeated group. Each
node also tracks match statistics, which are later used to separate the main content from boilerplate.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import groupby

from xxhash import xxh3_64_intdigest

from daytally.llm.html_tokens import EndTag, StartTag, Token

TEXT = "#text"

_MAX_NAMES_LENGTH = 80


@dataclass(slots=True, eq=False)
class Part:
    """A node in a wrapper tree: an element with its children, or a text node. The root has an empty tag."""

    tag: str
    names: str = ""
    optional: bool = False
    # Adjacent `repeated` siblings form one group, whose members may appear in any order.
    repeated: bool = False
    # The text's hash, if it is constant across all occurrences. A text node without a hash is a slot.
    literal: int | None = None
    pages: int = 1
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    parts: list["Part"] = field(default_factory=list)
    # In a single-page wrapper, the positions of the text tokens that this node represents.
    positions: list[int] = field(default_factory=list)

    @property
    def label(self) -> str:
        """The tag and its first name. Additional classes are omitted because they often vary between pages."""
        return f"{self.tag}.{self.names.partition(' ')[0]}" if self.names else self.tag

    @property
    def kind(self) -> tuple[str, str]:
        """The key used to detect repeated siblings: the labels of this node and its first child."""
        return self.label, self.parts[0].label if self.parts else ""

    def walk(self) -> Iterator["Part"]:
        """Yield this node and all its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.parts)

    def pattern(self) -> str:
        """Format the wrapper as an expression, such as `<h1>#slot</h1>(<p>#slot</p>)+(<div.note>#literal</div>)?`."""
        if self.tag == TEXT:
            return "#slot" if self.literal is None else "#literal"
        inner = "".join(
            _format_run_pattern(list(run), repeated)
            for repeated, run in groupby(self.parts, _is_repeated)
        )
        return f"<{self.label}>{inner}</{self.tag}>" if self.tag else inner

    def to_json(self) -> str:
        return json.dumps(self._as_list(), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Part":
        return cls._from_list(json.loads(text))

    def _as_list(self) -> list:
        counts = self.pages, self.occurrences, self.chars, self.link_chars
        children = [child._as_list() for child in self.parts]
        return [
            self.tag,
            self.names,
            self.optional,
            self.repeated,
            self.literal,
            *counts,
            children,
        ]

    @classmethod
    def _from_list(cls, values: list) -> "Part":
        return cls(*values[:-1], parts=[cls._from_list(child) for child in values[-1]])


def build_page_wrapper(tokens: Iterable[Token]) -> Part:
    """Build the wrapper for a single page, collapsing repeated siblings into groups."""
    stack = [Part("")]
    for position, token in enumerate(tokens):
        if isinstance(token, StartTag):
            stack.append(Part(token.tag, " ".join(token.names)[:_MAX_NAMES_LENGTH]))
        elif isinstance(token, EndTag):
            element = _collapse_repeats(stack.pop())
            stack[-1].parts.append(element)
        else:
            literal = xxh3_64_intdigest(token.text)
            text = Part(
                TEXT,
                literal=literal,
                chars=len(token.text),
                link_chars=token.link_chars,
                positions=[position],
            )
            stack[-1].parts.append(text)
    return _collapse_repeats(stack[0])


def generalise(wrapper: Part, other: Part, same_page: bool = False) -> Part:
    """Generalise `wrapper` in place to also match everything `other` matches, and return it. Do not reuse `other`."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    if wrapper.literal != other.literal:
        wrapper.literal = None
    wrapper.pages += 0 if same_page else other.pages
    wrapper.occurrences += other.occurrences
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.positions += other.positions if same_page else ()
    if len(wrapper.parts) == len(other.parts) == 1 and wrapper.kind == other.kind:
        generalise(wrapper.parts[0], other.parts[0], same_page)
    elif wrapper.parts or other.parts:
        wrapper.parts = _merge_parts(align(wrapper.parts, other.parts), same_page)
    return wrapper


def align(
    left: list[Part], right: list[Part], by: tuple[str, ...] = ("kind", "label")
) -> list[tuple]:
    """Align two node sequences in order, matching by `kind`, then by `label`. Unmatched nodes are paired with None."""
    if not (by and left and right):
        return [*((node, None) for node in left), *((None, node) for node in right)]
    left_keys, right_keys = (
        [getattr(node, by[0]) for node in side] for side in (left, right)
    )
    if left_keys == right_keys:
        return list(zip(left, right, strict=True))
    pairs = []
    for op, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_keys, right_keys
    ).get_opcodes():
        left_slice = left[left_start:left_end]
        right_slice = right[right_start:right_end]
        pairs += (
            zip(left_slice, right_slice, strict=True)
            if op == "equal"
            else align(left_slice, right_slice, by[1:])
        )
    return pairs


def prune_rare_parts(wrapper: Part, max_nodes: int) -> Part:
    """Limit a wrapper's size in place by pruning the nodes seen on the fewest pages, breaking ties by least text.

    The limit is the larger of `max_nodes` and twice the average node count per page, so a node present on at least
    half of the pages is retained regardless of page size.
    """
    nodes = list(wrapper.walk())
    limit = max(max_nodes, 2 * sum(node.pages for node in nodes) // wrapper.pages)
    if len(nodes) > limit:
        subtree_chars = {}
        for node in reversed(nodes):
            subtree_chars[node] = node.chars + sum(
                subtree_chars[child] for child in node.parts
            )
        # The sort is stable, so an element precedes all its descendants.
        retained_nodes = set(
            sorted(nodes, key=lambda node: (-node.pages, -subtree_chars[node]))[:limit]
        )
        for node in retained_nodes:
            node.parts = [child for child in node.parts if child in retained_nodes]
    return wrapper


def _collapse_repeats(element: Part) -> Part:
    """Merge children of the same `kind`, marking all nodes from its first to last occurrence as a repeated group."""
    if len(element.parts) < 2:
        return element
    index_by_kind = {}
    unique_children = []
    group_ends = {}
    for child in element.parts:
        index = index_by_kind.setdefault(child.kind, len(unique_children))
        if index == len(unique_children):
            unique_children.append(child)
        else:
            generalise(unique_children[index], child, same_page=True)
            group_ends[index] = len(unique_children)
    group_end = 0
    for index, child in enumerate(unique_children):
        group_end = max(group_end, group_ends.get(index, 0))
        child.repeated = index < group_end
    element.parts = unique_children
    return element


def _merge_parts(pairs: list[tuple], same_page: bool) -> list[Part]:
    # A node aligned between two members of a repeated group on the other side is added to that group.
    repeated_indices = set()
    for side in zip(*pairs, strict=True):
        present_indices = (index for index, node in enumerate(side) if node)
        for repeated, run in groupby(
            present_indices, lambda index, side=side: side[index].repeated
        ):
            indices = list(run)
            repeated_indices.update(
                range(indices[0], indices[-1] + 1) if repeated else ()
            )
    merged = []
    for index, (left, right) in enumerate(pairs):
        node = generalise(left, right, same_page) if left and right else left or right
        node.optional |= not (left and right)
        node.repeated = index in repeated_indices
        merged.append(node)
    return merged


def _is_repeated(part: Part) -> bool:
    return part.repeated


def _format_run_pattern(run: list[Part], repeated: bool) -> str:
    if repeated and len(run) == 1:
        return f"({run[0].pattern()}){'*' if run[0].optional else '+'}"
    members = "".join(
        f"({node.pattern()})?" if repeated or node.optional else node.pattern()
        for node in run
    )
    return f"({members})+" if repeated else members
