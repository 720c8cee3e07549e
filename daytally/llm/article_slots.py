"""Select the wrapper slots that contain the article text.

Most signals come from the site wrapper: which texts are constant across the site, which are links, and which element
has the most prose on a typical page. As a result, even a page with a short article and a long sidebar is extracted
like the rest of its site. Markup that explicitly labels an element as boilerplate is trusted.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

from daytally.llm.html_tokens import HEADINGS, tokenize
from daytally.llm.wrappers import TEXT, Part, align, build_page_wrapper

# Tags, and words in class names, ids and ARIA roles, that conventionally mark boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies dialog footer header login masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies reply search share sidebar social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
_ARTICLE_TAGS = frozenset(["article", "main"])
_PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre th ul".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_MIN_TEMPLATE_PAGES = 3
_MENU_LINK_DENSITY = 0.8
_NESTED_WEIGHT = 0.5
_HEADLINE_WEIGHT = 1.5


def extract_article_text(html: str, site: Part | None) -> str:
    """Extract a page's article text, one block per line. Without a `site` wrapper, only the page itself is used."""
    tokens = tokenize(html)
    page = build_page_wrapper(tokens)
    if site:
        _apply_site_counts(page, site)
    _drop_boilerplate(page, _prose_chars(page))
    article = _find_article_element(page)
    has_variable_text = any(
        part.tag == TEXT and not _is_template(part) for part in article.walk()
    )
    positions = sorted(
        position
        for text in _iter_article_texts(article, has_variable_text)
        for position in text.positions
    )
    if positions and not _find_headline_positions(article):
        positions = [
            position
            for position in _find_headline_positions(page)
            if position < positions[0]
        ][-1:] + positions
    return "\n".join(tokens[position].text for position in positions)


def _apply_site_counts(page: Part, site: Part) -> None:
    """Copy the site wrapper's statistics to the matching page parts. Unmatched parts keep their own counts."""
    page.literal, page.pages, page.occurrences = (
        site.literal,
        site.pages,
        site.occurrences,
    )
    page.chars, page.link_chars = site.chars, site.link_chars
    for page_part, site_part in align(page.parts, site.parts):
        if page_part and site_part:
            _apply_site_counts(page_part, site_part)
        elif site_part and _is_body_text(site_part):
            # Prose that is missing from this page still helps identify the site's article element.
            page.chars += round(_prose_chars(site_part) * site_part.pages)


def _drop_boilerplate(
    element: Part, page_prose_chars: float, in_article: bool = False
) -> None:
    in_article |= element.tag in _ARTICLE_TAGS
    content_parts = []
    for part in element.parts:
        if not _has_boilerplate_name(part.tag, part.names) or _wraps_article(
            part, page_prose_chars
        ):
            _drop_boilerplate(part, page_prose_chars, in_article)
            content_parts.append(part)
        elif in_article and "header" in f"{part.tag} {part.names}":
            content_parts += (node for node in part.walk() if node.tag in HEADINGS)
    element.parts = content_parts


@lru_cache(maxsize=1024)
def _has_boilerplate_name(tag: str, names: str) -> bool:
    return tag in _BOILERPLATE_TAGS or any(
        word.lower() in _BOILERPLATE_WORDS for word in _NAME_WORD.findall(names)
    )


def _wraps_article(part: Part, page_prose_chars: float) -> bool:
    """Return whether the part is a form or layout element, such as `has-sidebar`, that contains the whole article."""
    if part.tag not in {"div", "form", "section", *_ARTICLE_TAGS}:
        return False
    tags = {node.tag for node in part.walk()}
    return "main" in tags or (
        "h1" in tags
        and ("article" in tags or _prose_chars(part) > page_prose_chars / 2)
    )


def _find_article_element(page: Part) -> Part:
    main = next((part for part in page.walk() if part.tag == "main"), page)
    scores = {}
    _score_candidates(main, scores)
    best = max(scores, key=scores.get)
    articles = [part for part in scores if part.tag == "article"]
    with_headline = [
        part for part in articles if any(node.tag == "h1" for node in part.walk())
    ]
    # An `article` without a headline may be just a teaser, so require a minimum share of the prose.
    candidates = with_headline or [
        part
        for part in articles
        if 4 * _per_occurrence(part, _prose_chars(part)) >= scores[best]
    ]
    return max(
        candidates,
        key=lambda part: _per_occurrence(part, _prose_chars(part)),
        default=best,
    )


def _score_candidates(element: Part, scores: dict[Part, float]) -> float:
    """Score candidate article elements, giving full weight to their own paragraphs and less to nested ones."""
    total = _own_prose_chars(element)
    for part in element.parts:
        child_score = (
            _body_prose_chars(part)
            if _is_body_text(part)
            else _NESTED_WEIGHT * _score_candidates(part, scores)
        )
        total += _per_occurrence(part, child_score) if _is_record(part) else child_score
    has_headline = any(part.tag == "h1" for part in element.parts)
    scores[element] = _per_occurrence(element, total) * (
        _HEADLINE_WEIGHT if has_headline else 1
    )
    return total


def _is_body_text(part: Part) -> bool:
    """Return whether the part is a non-boilerplate text node, prose element or repeated text-only element."""
    if _has_boilerplate_name(part.tag, part.names):
        return False
    is_text_only = [child.tag for child in part.parts] == [TEXT]
    return (
        part.tag == TEXT or part.tag in _PROSE_TAGS or (part.repeated and is_text_only)
    )


def _is_record(part: Part) -> bool:
    """Return whether the part is a repeated multi-field record (e.g. a comment and its author), not a text section."""
    if not part.repeated or part.tag == "section" or part.kind[1] == "h2":
        return False
    return sum(node.tag == TEXT for node in part.walk()) > 1


def _body_prose_chars(element: Part) -> float:
    child_counts = ((part, _body_prose_chars(part)) for part in element.parts)
    return _own_prose_chars(element) + sum(
        _per_occurrence(part, chars) if _is_record(part) else chars
        for part, chars in child_counts
    )


def _prose_chars(element: Part) -> float:
    """Return the average number of non-link characters per page. Constant text counts once for the whole site."""
    return _own_prose_chars(element) + sum(map(_prose_chars, element.parts))


def _own_prose_chars(part: Part) -> float:
    return (
        (part.chars - part.link_chars)
        / part.pages
        / (1 if part.literal is None else part.pages)
    )


def _per_occurrence(element: Part, per_page: float) -> float:
    """Convert a per-page value to a per-occurrence value, so that many comments do not outscore the article."""
    return per_page * element.pages / element.occurrences


def _iter_article_texts(element: Part, drop_templates: bool) -> Iterator[Part]:
    """Yield the article's text nodes, skipping link lists and, optionally, notices from the site template."""
    is_paragraph = element.tag in HEADINGS or element.label == "p"
    is_prose = is_paragraph or element.label in _PROSE_TAGS or element.label == "td"
    for part in element.parts:
        if part.tag != TEXT:
            yield from _iter_article_texts(part, drop_templates)
        elif is_paragraph or part.link_chars <= _MENU_LINK_DENSITY * part.chars:
            if is_prose or not (drop_templates and _is_template(part)):
                yield part


def _is_template(text: Part) -> bool:
    return text.literal is not None and text.pages >= _MIN_TEMPLATE_PAGES


def _find_headline_positions(element: Part) -> list[int]:
    """Return the token positions of `h1` headings, excluding template text such as the site name."""
    texts = (text for part in element.walk() if part.tag == "h1" for text in part.parts)
    return sorted(
        position
        for text in texts
        if not _is_template(text)
        for position in text.positions
    )
