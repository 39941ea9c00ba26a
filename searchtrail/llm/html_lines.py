"""Extract one text line per block from an HTML page, and use the markup to flag boilerplate and main content."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

# An article element without a headline is the main region only if it holds at least this fraction of the page's text.
MIN_ARTICLE_SHARE = 0.2

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "iframe",
    "noscript",
    "noembed",
    "noframes",
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template video".split()
)
# Keywords in a class, id or role that indicate boilerplate, followed by those that indicate an article container.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies share sharing sidebar social sponsor
    sponsored subscribe teaser toolbar topbar widget""".split()
)
_ARTICLE_WORDS = ("article", "entry", "post", "story")
_ARTICLE_NAME_PATTERN = re.compile(
    rf"(?:{'|'.join(_ARTICLE_WORDS)})[-_]*(?:body|content|text)|article"
)
# Maps an open element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Every alternative can match up to the end of the input, so that malformed markup is consumed once and not rescanned.
_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|!\[CDATA\[.*?(?:\]\]>|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Headings that introduce reader comments or related links, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|responses|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

# Bit flags for a text node's context. An article is *wrapped* if it or an ancestor looks like boilerplate.
(
    _IN_FURNITURE,
    _IN_MAIN,
    _IN_ARTICLE,
    _IN_WRAPPED,
    _IN_PROSE,
    _IN_HEADER,
    _IN_FORM,
    _IN_LINK,
    _IN_TITLE,
) = (1 << bit for bit in range(9))


class Line(NamedTuple):
    """A block's text, flagged as boilerplate (``is_furniture``) or content only if the markup is unambiguous."""

    text: str
    is_furniture: bool
    is_content: bool


def page_lines(page: str) -> list[Line]:
    """Return the lines in document order, with character references decoded and ASCII whitespace collapsed.

    Boilerplate is anything marked as such by tags, roles or class names, plus everything outside a marked-up
    article except headlines. Content is the prose inside a marked-up article.
    """
    blocks = list(_iter_text_blocks(page))
    boilerplate_mask = _IN_FURNITURE | _IN_HEADER
    # Wrapped articles (comments or teasers) and forms are boilerplate, unless they contain all the text or all the
    # headlines. In that case they are layout containers for the whole page.
    for wrapper_flag in (_IN_WRAPPED, _IN_FORM):
        remaining_flags = [flags for _, flags in blocks if not flags & boilerplate_mask]
        if not all(
            flags & wrapper_flag
            for flags in [flags for flags in remaining_flags if flags & _IN_TITLE]
            or remaining_flags
        ):
            boilerplate_mask |= wrapper_flag
    region_flag = _find_main_region_flag(
        [
            (text, flags)
            for text, flags in blocks
            if not flags & (boilerplate_mask | _IN_LINK)
        ]
    )
    lines = []
    for text, flags in blocks:
        is_outside_content = (
            not flags & region_flag if region_flag else flags & _IN_LINK
        )
        is_boilerplate = bool(
            flags & boilerplate_mask or (is_outside_content and not flags & _IN_TITLE)
        )
        lines.append(
            Line(
                text,
                is_boilerplate,
                not is_boilerplate and _has_flags(flags, _IN_ARTICLE | _IN_PROSE),
            )
        )
    return lines


def _find_main_region_flag(blocks: list[tuple[str, int]]) -> int:
    """Return the flag of the narrowest region with the main text, or 0. Some pages mark only teasers as articles."""
    for region_flag in (_IN_ARTICLE, _IN_MAIN):
        region_blocks = [(text, flags) for text, flags in blocks if flags & region_flag]
        region_chars, total_chars = (
            sum(len(text) for text, _ in group) for group in (region_blocks, blocks)
        )
        if region_blocks and (
            region_chars >= MIN_ARTICLE_SHARE * total_chars
            or any(flags & _IN_TITLE for _, flags in region_blocks)
        ):
            return region_flag
    return 0


def _has_flags(flags: int, mask: int) -> bool:
    return flags & mask == mask


def _iter_text_blocks(page: str) -> Iterator[tuple[str, int]]:
    """Yield the text between block tags, with the flags common to all of its visible text nodes."""
    open_elements = _OpenElementStack()
    text_nodes = []
    common_flags = -1
    for text, is_end_tag, name, attributes in _tokenise_html(page):
        if text and not open_elements.hides_inline_text():
            text_nodes.append(
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if common_flags == -1 or text.strip(" \t\n\f\r|·•/-"):
                common_flags &= -1 if text.isspace() else open_elements.flags
        if name in _BLOCK_TAGS and text_nodes:
            line = b" ".join("".join(text_nodes).encode().split()).decode().strip()
            if is_end_tag and name[1:].isdigit() and _is_appendix(line, common_flags):
                open_elements.close(name)
                open_elements.make_furniture()
                common_flags |= _IN_FURNITURE
            if line:
                yield line, common_flags
            text_nodes, common_flags = [], -1
        if is_end_tag:
            open_elements.close(name)
        elif (
            name
            and name not in _VOID_TAGS
            and not (attributes.endswith(("'/", '"/', " /")) or attributes == "/")
        ):
            open_elements.open(name, attributes)


def _is_appendix(heading: str, flags: int) -> bool:
    return not flags & (_IN_ARTICLE | _IN_TITLE) and bool(
        _APPENDIX_HEADING.fullmatch(heading)
    )


def _tokenise_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, declarations and raw text elements have an empty tag name."""
    position = 1 if page.startswith("\ufeff") else 0
    while match := _MARKUP_PATTERN.search(page, position):
        slash, name, attributes = match.groups("")
        text = page[position : match.start()]
        name = name.lower()
        position = match.end()
        if name in _RAW_TEXT_END_PATTERNS and not slash:
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
            name = ""
        yield text, bool(slash), name, attributes
    yield page[position:], True, "html", ""


class _OpenElementStack:
    """The stack of open elements, each with its own flags and those of its innermost enclosing block."""

    def __init__(self) -> None:
        self._stack = [("", 0, "", 0)]
        self._counts = Counter()

    @property
    def flags(self) -> int:
        return self._stack[-1][1]

    def hides_inline_text(self) -> bool:
        """Return whether the current text is in inline boilerplate, such as a button, in a non-boilerplate block."""
        _, flags, _, block_flags = self._stack[-1]
        return bool(flags & ~block_flags & _IN_FURNITURE)

    def make_furniture(self) -> None:
        """Mark the rest of the innermost element as boilerplate."""
        name, flags, block_name, block_flags = self._stack.pop()
        self._stack.append(
            (name, flags | _IN_FURNITURE, block_name, block_flags | _IN_FURNITURE)
        )

    def open(self, name: str, attributes: str) -> None:
        if name == "a":
            self.close("a")
        while name in _IMPLICITLY_CLOSED_BY.get(self._stack[-1][2], ()):
            self.close(self._stack[-1][2])
        _, flags, block_name, block_flags = self._stack[-1]
        own_flags = (
            _element_flags(name, attributes)
            if len(attributes) < 200
            else _element_flags.__wrapped__(name, attributes)
        )
        flags |= own_flags
        if own_flags & (_IN_ARTICLE | _IN_MAIN):
            flags &= ~_IN_FORM
            if flags & _IN_FURNITURE and not flags & _IN_WRAPPED:
                flags ^= _IN_FURNITURE | _IN_WRAPPED
        if flags & (_IN_ARTICLE | _IN_MAIN):
            flags &= ~_IN_HEADER
        self._stack.append(
            (name, flags, name, flags)
            if name in _BLOCK_TAGS
            else (name, flags, block_name, block_flags)
        )
        self._counts[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost element with this name and its open descendants. An unmatched end tag is ignored."""
        closed_name = None
        while self._counts[name] and closed_name != name:
            closed_name = self._stack.pop()[0]
            self._counts[closed_name] -= 1


@lru_cache(maxsize=8_192)
def _element_flags(name: str, attributes: str) -> int:
    attrs = {
        key: "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE_PATTERN.findall(
            _CAMEL_CASE_BOUNDARY.sub("-", attributes).lower()
        )
    }
    # Ignore class and id on html, body and main, where they describe layout, and on code, where they describe
    # syntax. Ignore heading ids, which just repeat the heading text.
    label_attrs = (
        ()
        if name in ("html", "body", "main", "code")
        else ("class",) if name[1:].isdigit() else ("class", "id")
    )
    labels = [
        label for key in (*label_attrs, "role") for label in attrs.get(key, "").split()
    ]
    labels = [
        label
        for label in labels
        if not label.startswith(("has-", "with-", "no-", "tag-", "category-"))
    ]
    words = {word for label in labels for word in re.findall("[a-z]+", label)}
    if name not in _BLOCK_TAGS:
        words -= {"comment"}
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    flag_conditions = {
        _IN_FURNITURE: name in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or is_hidden
        or _INVISIBLE_STYLE.search(attrs.get("style", "")),
        _IN_MAIN: name == "main" or attrs.get("role") == "main",
        _IN_ARTICLE: any(
            map(
                _ARTICLE_NAME_PATTERN.fullmatch,
                (name, attrs.get("itemprop", ""), *labels),
            )
        ),
        _IN_PROSE: name in _PROSE_TAGS,
        _IN_HEADER: "header" in {name, *words} and words.isdisjoint(_ARTICLE_WORDS),
        _IN_FORM: name == "form",
        _IN_LINK: name == "a" and "href" in attrs,
        _IN_TITLE: name == "h1",
    }
    return sum(flag for flag, is_set in flag_conditions.items() if is_set)
