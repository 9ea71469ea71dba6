"""Parse a web page into lines of text using the standard library's event-based HTML parser.

A line is the text of one block element, so minified and indented pages produce the same lines.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text blocks make up parts of an article, while containers can hold an entire article.
_TEXT_BLOCKS = HEADINGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre"
    " summary table tbody tfoot th thead tr ul".split()
)
CONTAINERS = frozenset(
    "article body center div fieldset form html main section td".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BLOCKS = _TEXT_BLOCKS | CONTAINERS | _BOILERPLATE_TAGS
# Elements whose content is skipped, and void elements, which have no content.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps elements with optional end tags to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCKS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# ARIA roles and class/id keywords that commonly indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = re.compile(
    r"ads?|adsbygoogle|advert\w*|aside|banner|breadcrumbs?|comments?|commentlist|consent|cookies?"
    r"|copyright|disqus|foot|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|pager|pagination|popup|promo|related|replies|reply|share|sharing|side"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|topbar|widget"
)
# Words after these modifiers don't identify the element: "has-sidebar" is not itself a sidebar.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning lines `first` (inclusive) to `end` (exclusive)."""

    tag: str
    parent: "Block | None"
    first: int
    end: int = 0
    classes: str = ""
    is_furniture: bool = False
    is_declared_content: bool = False


@dataclass(slots=True)
class Line:
    text: str
    link_chars: int
    tags: int
    block: Block


def parse_page(html: str) -> tuple[list[Line], list[Block]]:
    """Return the lines in document order and the non-empty blocks, parents before children."""
    parser = _PageParser()
    # Browsers treat marked sections as comments, but HTMLParser may reject unknown ones.
    parser.feed(html.replace("<![", "<!_["))
    parser.finish()
    return parser.lines, [block for block in parser.blocks if block.end > block.first]


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.block = Block("html", None, 0)
        self.lines: list[Line] = []
        self.blocks = [self.block]
        # Stack of open elements as (tag, hides_content, is_link).
        self.open: list[tuple[str, bool, bool]] = []
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.hiding = self.links = self.tags = self.link_chars = 0
        self.after_break = False

    def finish(self) -> None:
        # A truncated page may end inside a tag or comment, which must not be flushed as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        while self.open:
            self._pop()
        self._end_line()
        self.block.end = len(self.lines)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCKS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self.block.tag, ()):
                self._close(self.block.tag)
            self._end_line()
        elif tag == "br":
            # A single <br> counts as whitespace, while two in a row start a new paragraph.
            if self.after_break:
                self._end_line()
            self.pieces.append(" ")
            self.after_break = True
        elif tag == "a" and self.open_tags["a"] and self.open[-1][0] == "a":
            self._pop()
        self.tags += not self.hiding
        if tag in _VOID_TAGS:
            return
        hides_content = (
            tag in _SKIPPED_TAGS or bool(attributes) and _is_hidden(attributes)
        )
        is_link = tag == "a" and "href" in attributes
        self.open.append((tag, hides_content, is_link))
        self.open_tags[tag] += 1
        self.hiding += hides_content
        self.links += is_link
        if tag in _BLOCKS:
            self.block = _new_block(tag, attributes, self.block, len(self.lines))
            self.blocks.append(self.block)

    def handle_endtag(self, tag: str) -> None:
        if not self.open_tags[tag]:
            if tag == "p":
                self._end_line()
        elif (
            tag in _BLOCKS
            or tag in _SKIPPED_TAGS
            or tag == "a"
            or self._is_open_in_this_block(tag)
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.hiding:
            self.pieces.append(data)
            self.after_break = self.after_break and data.isspace()
            if self.links:
                self.link_chars += len(data.strip())

    def _is_open_in_this_block(self, tag: str) -> bool:
        """Check if `tag` opened in this block, so misnested inline end tags don't close blocks."""
        names = (name for name, *_ in reversed(self.open))
        return tag == next(name for name in names if name == tag or name in _BLOCKS)

    def _close(self, tag: str) -> None:
        while self._pop() != tag:
            pass

    def _pop(self) -> str:
        tag, hides_content, is_link = self.open.pop()
        if tag in _BLOCKS:
            self._end_line()
            self.block.end, self.block = len(self.lines), self.block.parent
        self.open_tags[tag] -= 1
        self.hiding -= hides_content
        self.links -= is_link
        return tag

    def _end_line(self) -> None:
        if self.pieces and not self.hiding:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.link_chars, len(text))
                self.lines.append(Line(text, link_chars, self.tags, self.block))
                self.tags = 0
            self.pieces, self.link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def _new_block(
    tag: str, attributes: dict[str, str], parent: Block, first_line: int
) -> Block:
    role = attributes.get("role")
    classes = attributes.get("class", "")
    names = f"{classes} {attributes.get('id', '')}".split()
    is_declared_content = (
        tag in ("article", "main")
        or role in ("article", "main")
        or attributes.get("itemprop") == "articleBody"
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (
            tag not in ("html", "body", "main", *HEADINGS)
            and any(map(_is_boilerplate_name, names))
        )
    )
    return Block(
        tag, parent, first_line, 0, classes, is_boilerplate, is_declared_content
    )


def _is_boilerplate_name(name: str) -> bool:
    words = map(str.lower, _WORD.findall(name))
    words_before_modifier = takewhile(lambda word: word not in _MODIFIER_WORDS, words)
    return any(map(_BOILERPLATE_WORDS.fullmatch, words_before_modifier))
