"""Parse HTML into lines of text, each annotated with role flags derived from the markup."""

import re
from collections import Counter
from functools import lru_cache, reduce
from html import unescape

# Role flags for a line's enclosing elements. A form is boilerplate unless it wraps the article.
# FURNITURE is a counter, added once for each boilerplate element that encloses the line.
ARTICLE, PROSE, HEADLINE, FORM, LINK, HIDDEN, FURNITURE = (1 << bit for bit in range(7))

# Block elements start a new line, void elements have no content, and raw text is not parsed.
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Elements whose end tag may be omitted before the next sibling.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

ELEMENT_ROLES = {
    **dict.fromkeys(
        "blockquote caption dd dt figcaption h2 h3 h4 h5 h6 li p pre td th".split(),
        PROSE,
    ),
    **dict.fromkeys("aside dialog footer header menu nav".split(), FURNITURE),
    **dict.fromkeys(
        "audio button canvas object select svg template video".split(), HIDDEN
    ),
    **{
        "article": ARTICLE,
        "main": ARTICLE,
        "h1": PROSE | HEADLINE,
        "form": FORM,
        "a": LINK,
    },
}
# Keywords that mark boilerplate in a class, id or role, and prefixes that only describe layout.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social sponsor
    sponsored subscribe toolbar""".split()
)
LAYOUT_PREFIXES = frozenset("category has no tag with without".split())

TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
ROLE_HINT_PATTERN = re.compile("class|id|role|style|itemprop", re.IGNORECASE)


def text_lines(html: str) -> list[tuple[str, int]]:
    """Return (text, roles) for each block with visible text, in document order.

    Character references are decoded and whitespace is collapsed. Malformed markup is tolerated:
    unmatched end tags are ignored, and unclosed elements are closed with their parent.
    """
    lines = []
    parts = []
    roles = []
    open_elements = _OpenElements()
    position = 0
    while True:
        tag = TAG_PATTERN.search(html, position)
        text = html[position : tag.start() if tag else None]
        if text and not open_elements.roles & HIDDEN:
            parts.append(_decode_entities(text))
            if not text.isspace():
                roles.append(open_elements.roles)
        closing_slash, name, attributes = tag.groups("") if tag else ("", "br", "")
        name = name.lower()
        if parts and name in BLOCK_ELEMENTS:
            if line := " ".join("".join(parts).split()):
                lines.append((line, reduce(_common_roles, roles)))
            parts, roles = [], []
        if not tag:
            return lines
        position = tag.end()
        if closing_slash:
            open_elements.close(name)
        elif name in RAW_TEXT_END_PATTERNS and not _is_self_closing(attributes):
            position = RAW_TEXT_END_PATTERNS[name].search(html, position).end()
        elif name and name not in VOID_ELEMENTS:
            open_elements.open(name, attributes)


def furniture_depth(roles: int) -> int:
    """Return the number of boilerplate elements that enclose a line."""
    return roles // FURNITURE


def _common_roles(one: int, other: int) -> int:
    return furniture_depth(min(one, other)) * FURNITURE + (one & other) % FURNITURE


class _OpenElements:
    """The stack of open elements at the current parse position, with their combined role flags."""

    def __init__(self):
        self.roles = 0
        self._stack: list[tuple[str, int]] = []
        self._depth = Counter()

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_ELEMENTS:
            self.close("p")
            if self._stack and self._stack[-1][0] in IMPLIED_END_TAGS.get(name, ()):
                self.close(self._stack[-1][0])
        elif _is_self_closing(attributes):
            return
        self._stack.append((name, self.roles))
        self._depth[name] += 1
        role_attributes = (
            attributes if attributes and ROLE_HINT_PATTERN.search(attributes) else ""
        )
        self.roles = _resolve_element_roles(name, role_attributes, self.roles)

    def close(self, name: str) -> None:
        closed_name = None
        while closed_name != name and self._depth.get(name):
            closed_name, self.roles = self._stack.pop()
            self._depth[closed_name] -= 1


@lru_cache(maxsize=1024)
def _resolve_element_roles(name: str, attributes: str, outer: int) -> int:
    attrs = {
        key: value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    tag_roles = ELEMENT_ROLES.get(name, 0)
    if name in ("html", "body"):
        return outer
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return outer | HIDDEN
    if "main" in (name, attrs.get("role")) or attrs.get("itemprop") == "articlebody":
        return outer % FURNITURE & ~FORM | ARTICLE
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    tokenized_labels = [re.findall("[a-z]+", label) for label in labels]
    words = {
        word
        for tokens in tokenized_labels
        if LAYOUT_PREFIXES.isdisjoint(tokens)
        for word in tokens
    }
    if outer & ARTICLE:
        # A header inside an article contains the headline, so it is not boilerplate.
        words.discard("header")
        tag_roles = 0 if name == "header" else tag_roles
    if tag_roles & FURNITURE or (
        name in BLOCK_ELEMENTS and not BOILERPLATE_KEYWORDS.isdisjoint(words)
    ):
        outer += FURNITURE
    return (
        outer & ~(FORM | PROSE) if tag_roles & ARTICLE else outer
    ) | tag_roles % FURNITURE


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes == "/" or attributes.endswith((" /", '"/', "'/"))


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's int conversion limit.
        return unescape(re.sub(r"&#\d{1000,};?", "\ufffd", text))
