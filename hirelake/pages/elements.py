"""Flatten an HTML page into its visible text and a list of its elements.

Parsing runs per row in a Python UDF because Spark has no HTML parser. It follows
browser rules for comments, scripts, entities, void elements and omitted end tags. All
downstream processing uses native Spark expressions.
"""

import html
import re
import sys
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Elements are numbered in document order, so an element's descendants are `number` + 1 through `last`.
# Its text is the substring of the page text given by `start` (1-based) and `length`. `own_text`
# concatenates its direct text nodes, and `first_text` is the first of them with whitespace preserved.
ELEMENT_TYPE = pa.struct(
    [
        ("tag", pa.string()),
        ("attributes", pa.map_(pa.string(), pa.string())),
        ("own_text", pa.string()),
        ("first_text", pa.string()),
        *(
            (name, pa.int32())
            for name in (
                "start",
                "length",
                "number",
                "last",
                "parent",
                "nth_child",
                "nth_of_type",
            )
        ),
        ("last_child", pa.bool_()),
    ]
)
PAGE_TYPE = pa.struct([("text", pa.string()), ("elements", pa.list_(ELEMENT_TYPE))])

# A tag name (`*` for any) and a substring that must occur in the element's attribute values.
ElementFilter = tuple[str, str]
MATCH_ALL_FILTERS = (("*", ""),)

# Tags that do not introduce a line break.
INLINE_TAGS = frozenset("a b em i span strong time".split())

# Element categories from the HTML standard's parsing rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_SCOPE_TAGS = frozenset("caption object table td th".split())
_TABLE_TAGS = frozenset("caption col colgroup table tbody td tfoot th thead tr".split())
_HEAD_TAGS = frozenset("base link meta title".split())

# Maps a start tag to the tags it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, _SCOPE_TAGS | _BLOCK_TAGS - {"address", "div", "p"}),
    **dict.fromkeys(
        ("dd", "dt"),
        ({"dd", "dt"}, _SCOPE_TAGS | _BLOCK_TAGS - {"address", "div", "p"}),
    ),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _SCOPE_TAGS | _BLOCK_TAGS),
    "option": ({"option"}, {"select"}),
}

_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noembed|noframes"
_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(?i:
        ({_RAW_TEXT_TAGS})(?=[\s/>]){_TAG_REST}>(.*?)(?=</\1[\s/>]|\Z)        # an element without inner tags
        | (/?[a-z][^\s/>]*+)({_TAG_REST})>                                         # a start or end tag
        | !--(?:-?>|.*?(?:--!?>|\Z))                                               # a comment
        | /?[a-z].* | [!?/][^>]*+>?                                                # a cut-off tag, a declaration
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(?:#\d{1,32}|#[xX][0-9a-fA-F]{1,32}|[A-Za-z0-9]+)[;=]?")

# Maximum number of parsed pages a Python worker holds in memory at once.
_CHUNK_SIZE = 50


def parse_page(
    html_col: Column | str, clues: Collection[ElementFilter] = MATCH_ALL_FILTERS
) -> Column:
    """Parse a non-null HTML column into a struct of the body `text` and the `elements` matching any filter in `clues`."""

    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return parse_html_batches(batches, clues)

    # Pickle this module by value so it does not need to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # Mark the UDF as non-deterministic so the optimizer never duplicates the call into a filter.
    return arrow_udf(parse, from_arrow_type(PAGE_TYPE)).asNondeterministic()(html_col)


def parse_html_batches(
    batches: Iterable[pa.Array], clues: Collection[ElementFilter] = MATCH_ALL_FILTERS
) -> Iterator[pa.Array]:
    """Yield parsed pages in input order, in small chunks because a parsed page can be much larger than its HTML."""
    for batch in batches:
        # Cache attribute parsing, since pages from the same site repeat most of their tags.
        read_attributes = lru_cache(4096)(partial(attributes_if_wanted, clues=clues))
        for offset in range(0, len(batch), _CHUNK_SIZE):
            yield pa.array(
                [
                    flatten(page_html, read_attributes)
                    for page_html in batch.slice(offset, _CHUNK_SIZE).to_pylist()
                ],
                PAGE_TYPE,
            )


def attributes_if_wanted(
    tag: str, rest: str, clues: Collection[ElementFilter] = MATCH_ALL_FILTERS
) -> list[tuple] | None:
    """Parse attributes from `rest`, the text after a start tag's name. Return None if no filter in `clues` matches."""
    attributes = {}
    for name, *values in _ATTRIBUTE.findall(rest):
        attributes.setdefault(
            name.lower(), _ENTITY.sub(_unescape_attribute_entity, "".join(values))
        )
    if "class" in attributes:
        attributes["class"] = re.sub(r"[\t\n\f\r]", " ", attributes["class"])
    values = "".join(attributes.values())
    return (
        list(attributes.items())
        if any(name in ("*", tag) and substring in values for name, substring in clues)
        else None
    )


def flatten(
    page_html: str, read_attributes: Callable = attributes_if_wanted
) -> tuple[str, list[tuple]]:
    """Parse one HTML page into a (text, elements) tuple matching `PAGE_TYPE`."""
    parser = _PageParser(read_attributes)
    tokens = iter(_MARKUP.split(page_html))
    parser.add_text(next(tokens))
    template_depth = 0
    for raw_tag, raw_text, tag, rest, text in zip(*[tokens] * 5, strict=True):
        name = (tag or raw_tag or "").lower()
        if template_depth or name == "template":
            if not template_depth:
                parser.add_inert(name)
            template_depth += (name == "template") - (name == "/template")
        elif name.startswith("/"):
            parser.end_tag(name[1:])
        elif tag:
            parser.start_tag(name, rest)
        elif name in ("title", "textarea"):
            if parser.start_tag(name, ""):
                parser.add_text(raw_text)
        elif raw_tag:
            parser.add_inert(name)
        if text and not template_depth:
            parser.add_text(text)
    return parser.finish()


@dataclass(eq=False)
class _Element:
    """Mutable state of an element during parsing. `attributes` is None unless the element matches a filter."""

    tag: str
    number: int
    parent: "_Element | None"
    start: int
    end: int = 0
    last: int = 0
    children: int = 0
    nth_child: int = 1
    nth_of_type: int = 1
    attributes: list[tuple] | None = None
    own_texts: list[str] = field(default_factory=list)

    def as_row(self, page_text: str) -> tuple:
        start = self.start + (self.end > self.start and page_text[self.start] in " \n")
        parent_number, sibling_count = (
            (self.parent.number, self.parent.children) if self.parent else (-1, 1)
        )
        span_fields = start + 1, self.end - start, self.number, self.last
        position_fields = (
            parent_number,
            self.nth_child,
            self.nth_of_type,
            self.nth_child == sibling_count,
        )
        text_fields = " ".join("".join(self.own_texts).split()), "".join(
            self.own_texts[:1]
        )
        return self.tag, self.attributes, *text_fields, *span_fields, *position_fields


class _PageParser:
    """Accumulates a page's whitespace-normalized text and tracks each element's span within it."""

    def __init__(self, read_attributes: Callable):
        self.read_attributes = read_attributes
        self.elements = [_Element("body", 0, None, 0)]
        self.open = self.elements.copy()
        self.open_tags = {"body": 1}
        self.of_type = {}
        self.pieces = []
        self.size = 0
        # Pending separator (space or newline) to emit before the next word.
        self.gap = ""
        self.start_tag("body", "")

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = _ENTITY.sub(lambda match: html.unescape(match[0]), text)
        self.open[-1].own_texts.append(text)
        if not self.gap and text[:1].isspace():
            self.gap = " "
        if normalized := " ".join(text.split()):
            fragment = self.gap + normalized if self.size else normalized
            self.pieces.append(fragment)
            self.size += len(fragment)
            self.gap = " " if text[-1].isspace() else ""

    def add_inert(self, tag: str) -> None:
        """Handle an element whose content is not rendered. Inside the body it still counts toward sibling positions."""
        if len(self.elements) > 1 or self.size:
            self.open[-1].children += 1
            if tag not in ("script", "style"):
                self.gap = "\n"

    def start_tag(self, tag: str, rest: str) -> bool:
        """Handle a start tag and return whether it opened an element inside the body."""
        if tag in ("html", "head", "body") or (
            tag in _HEAD_TAGS and len(self.elements) == 1
        ):
            if tag == "body":
                self.elements[0].attributes = self.read_attributes(tag, rest)
            return False
        if tag in _TABLE_TAGS and tag != "table" and not self.open_tags.get("table"):
            return False
        if tag in _IMPLIED_END_TAG_RULES:
            self._close(*_IMPLIED_END_TAG_RULES[tag])
        if tag in _BLOCK_TAGS and self.open_tags.get("p"):
            self._close(("p",), _SCOPE_TAGS)
        if tag in _HEADING_TAGS and self.open[-1].tag in _HEADING_TAGS:
            self._pop()
        self._push(tag).attributes = self.read_attributes(tag, rest)
        if tag in _VOID_TAGS or (
            rest.endswith("/") and any(map(self.open_tags.get, ("svg", "math")))
        ):
            self._pop()
        return True

    def end_tag(self, tag: str) -> None:
        if tag == "body":
            return
        if tag == self.open[-1].tag:
            self._pop()
        elif tag in _TABLE_TAGS:
            self._close((tag,), ("table",))
        else:
            self._close(
                _HEADING_TAGS if tag in _HEADING_TAGS else (tag,),
                _SCOPE_TAGS if tag in _BLOCK_TAGS else _BLOCK_TAGS,
            )
        if tag in ("p", "br"):
            self.gap = "\n"

    def finish(self) -> tuple[str, list[tuple]]:
        while self.open:
            self._pop()
        page_text = "".join(self.pieces)
        return page_text, [
            element.as_row(page_text)
            for element in self.elements
            if element.attributes is not None
        ]

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        """Close the innermost open element in `tags`, unless one of `boundary_tags` is open inside it."""
        if any(map(self.open_tags.get, tags)):
            innermost = next(
                element
                for element in reversed(self.open)
                if element.tag in tags or element.tag in boundary_tags
            )
            while innermost.tag in tags and self._pop() is not innermost:
                pass

    def _push(self, tag: str) -> _Element:
        parent = self.open[-1]
        element = _Element(tag, len(self.elements), parent, self.size)
        element.nth_child = parent.children = parent.children + 1
        element.nth_of_type = self.of_type[parent, tag] = (
            self.of_type.get((parent, tag), 0) + 1
        )
        self.elements.append(element)
        self.open.append(element)
        self.open_tags[tag] = self.open_tags.get(tag, 0) + 1
        if tag not in INLINE_TAGS:
            self.gap = "\n"
        return element

    def _pop(self) -> _Element:
        element = self.open.pop()
        self.open_tags[element.tag] -= 1
        element.end, element.last = self.size, len(self.elements) - 1
        if element.tag not in INLINE_TAGS:
            self.gap = "\n"
        return element


def _unescape_attribute_entity(match: re.Match) -> str:
    """Unescape only numeric references and complete entity names, so a URL like `?a=1&copy=2` stays intact."""
    entity = match[0]
    return (
        html.unescape(entity)
        if entity[1] == "#" or entity[1:] in html.entities.html5
        else entity
    )
