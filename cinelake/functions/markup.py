"""Extract links, text and attributes from stored HTML.

Links do not depend on nesting, so they are extracted with Spark's regex functions. Finding the end
of an element does, so text is extracted by a small Arrow UDF that parses each page once.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# These patterns are valid in both Java and Python.
_END_OF_INPUT = r"(?![\s\S])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|\S*+)"""
_IGNORED_MARKUP = rf"!--.*?(?:-->|{_END_OF_INPUT})|(script|style)(?=[\s/>]).*?(?:</\1\s*>|{_END_OF_INPUT})|[!?][^>]*+>?"

_ANCHOR = rf"(?is)<(?:{_IGNORED_MARKUP}|a(?=[\s/])({_ATTRIBUTES})>|[a-z]{_ATTRIBUTES}>)"
_OTHER_ATTRIBUTE = rf"[\s/]*+(?!href\s*+=)[^\s=/]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_HREF = rf"(?i)^(?:{_OTHER_ATTRIBUTE})*+[\s/]*+href\s*+=\s*+({_ATTRIBUTE_VALUE})"

_MARKUP = re.compile(
    rf"(?is)<(?:{_IGNORED_MARKUP}|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|{_END_OF_INPUT}))"
)
_ATTRIBUTE = re.compile(rf"([^\s=/]+)(?:\s*=\s*({_ATTRIBUTE_VALUE}))?")
# HTML void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Suffixes that mark a self-closing tag. Any other trailing slash is part of an unquoted value.
_SELF_CLOSING_SUFFIXES = frozenset(["/", " /", "\t/", "\n/", '"/', "'/"])

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Selector:
    """An extraction rule for the first ``tag`` element that has ``css_class``.

    A class containing spaces must match the whole class attribute. Extracts ``attribute`` if set,
    otherwise the text of each ``inner`` descendant if set, otherwise the element's own text.
    Text nodes are concatenated, each stripped of surrounding whitespace if ``strip`` is set.
    """

    tag: str
    css_class: str | None = None
    inner: str | None = None
    attribute: str | None = None
    strip: bool = True


def link_targets(html: Column | str) -> Column:
    """Extract the ``href`` of every ``a`` element outside comments, scripts and styles.

    Entity-encoded slashes from templates are decoded; other entities are left unchanged.
    """

    def extract_href(attributes: Column) -> Column:
        href = F.btrim(F.regexp_extract(attributes, _HREF, 1), F.lit("\"'"))
        return F.regexp_replace(href, "(?i)&(?:#47|#x2f|sol);", "/")

    anchors = F.array_remove(F.regexp_extract_all(html, F.lit(_ANCHOR), 2), "")
    return F.array_remove(F.transform(anchors, extract_href), "")


def select_values(html: Column | str, selectors: Mapping[str, Selector]) -> Column:
    """Return a struct with one array field per selector; a field is null if no element matches."""

    @F.arrow_udf(", ".join(f"`{name}` array<string>" for name in selectors))
    def select_from_pages(pages: pa.Array) -> pa.Array:
        values = [
            tuple(map(_ParsedPage(page.as_py() or "").select, selectors.values()))
            for page in pages
        ]
        return pa.array(
            values, pa.struct({name: pa.list_(pa.string()) for name in selectors})
        )

    return select_from_pages(html)


class _ParsedPage:
    """A tokenized HTML page: ``pieces[i]`` is the text between tags ``i`` and ``i + 1``."""

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        self.attributes = parts[3::4]
        self.pieces = parts[4::4]
        self.starts: dict[str, list[int]] = defaultdict(list)
        # Start index -> end index. An unclosed element ends with its parent or at the end of the page.
        self.ends: dict[int, int] = {}
        open_elements, open_counts = [], defaultdict(int)
        for index, raw_tag in enumerate(parts[2::4]):
            tag = raw_tag.lower().lstrip("/") if raw_tag else None
            if tag and raw_tag[0] != "/":
                self.starts[tag].append(index)
                if (
                    tag not in _VOID_TAGS
                    and self.attributes[index][-2:] not in _SELF_CLOSING_SUFFIXES
                ):
                    open_elements.append((tag, index))
                    open_counts[tag] += 1
            elif open_counts[tag]:
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, start = open_elements.pop()
                    open_counts[closed_tag] -= 1
                    self.ends[start] = index
        self.ends.update({start: len(self.pieces) for _, start in open_elements})

    def select(self, selector: Selector) -> list[str] | None:
        starts = self.starts[selector.tag]
        index = next(
            (index for index in starts if self._has_class(index, selector.css_class)),
            None,
        )
        if index is None:
            return None
        if selector.attribute:
            return self._attribute(index, selector.attribute)
        if selector.inner:
            descendants = [
                i
                for i in self.starts[selector.inner]
                if index < i < self.ends.get(index, index)
            ]
            return [self._text(element, selector.strip) for element in descendants]
        return [self._text(index, selector.strip)]

    def _has_class(self, index: int, css_class: str | None) -> bool:
        if css_class is None:
            return True
        if css_class.partition(" ")[0] not in self.attributes[index]:
            return False
        classes = " ".join(self._attribute(index, "class")).split()
        return css_class in classes or css_class.split() == classes

    def _attribute(self, index: int, attribute_name: str) -> list[str]:
        return [
            unescape(value[1:-1] if value.startswith(("'", '"')) else value)
            for name, value in _ATTRIBUTE.findall(self.attributes[index])
            if name.lower() == attribute_name
        ]

    def _text(self, index: int, strip: bool) -> str:
        text_nodes = map(unescape, self.pieces[index : self.ends.get(index, index)])
        return "".join(map(str.strip, text_nodes) if strip else text_nodes)
