"""Parse HTML pages into leaf text blocks and convert each block to a feature vector."""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hirelake.llm.arrays import lengths_to_offsets, split_words

HEADINGS = "h1 h2 h3 h4 h5 h6".split()
# Tags that contain or structure text, and page layout tags. Both kinds mark block boundaries.
TEXT_TAGS = [
    *HEADINGS,
    *"p pre blockquote ul ol li dl dt dd table tr td th caption figure figcaption summary".split(),
]
LAYOUT_TAGS = "body div section article main header footer nav aside form dialog menu address details center".split()
BLOCK_TAGS = {*TEXT_TAGS, *LAYOUT_TAGS, "hr", "fieldset", "legend", "hgroup"}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
NON_CONTENT_TAGS = set(
    "title script style noscript template svg canvas iframe object audio video select textarea button".split()
)
# Maps a start tag to the open tags it implicitly closes, scoped to the nearest enclosing list or table.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}

# Tags, roles and class or id keywords that indicate the purpose of a page section.
BOILERPLATE_HINTS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar toc",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side rail complementary widget related recommended trending popular share social tags",
    "notice": "cookie cookies consent gdpr notice alert dialog modal popup overlay paywall disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo banner",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments reply replies respond responses discussion disqus",
}
HINTS = {
    **BOILERPLATE_HINTS,
    "header": "header masthead logo",
    "article": "article articlebody",
    "content": "main content post entry story prose",
}

HASHED_NAME_BITS = 32
WORD_BUCKETS = 32
MEASURES = 13
_FLAGS = [
    *HINTS,
    *(
        f"{position} {tag}"
        for position in ("in", "leaf")
        for tag in TEXT_TAGS + LAYOUT_TAGS
    ),
]
FLAG_BITS = {flag: 1 << index for index, flag in enumerate(_FLAGS)}
PATH_BITS = len(FLAG_BITS) + HASHED_NAME_BITS
VECTOR_SIZE = MEASURES + PATH_BITS + WORD_BUCKETS
BOILERPLATE_BITS = sum(FLAG_BITS[kind] for kind in BOILERPLATE_HINTS)
_HINT_BITS = {
    word: FLAG_BITS[kind] for kind, words in HINTS.items() for word in words.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(has|with|no|layout|tag|category)[-_]\S+")
_WORD_CHAR_PATTERN = re.compile(r"\w")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Block(NamedTuple):
    """A leaf text block. ``path`` is a bitmask of the tags, hints and hashed names of its ancestors.

    ``box`` is the id of the nearest enclosing container (layout element or table cell), and ``outer_box`` its parent's.
    """

    text: str
    path: int
    box: int
    outer_box: int
    depth: int
    link_share: float


class _Element(NamedTuple):
    tag: str
    path: int = 0
    leaf: int = 0
    boxes: tuple[int, int] = (0, 0)
    depth: int = 0
    is_unseen: bool = False


class _BlockParser(HTMLParser):
    """Parser with a browser-like stack of open elements. Tolerates missing end tags and ignores unmatched ones."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("")]
        self._open_tags = Counter()
        self._boxes = 0
        self._pieces: list[tuple[str, _Element, bool]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS:
            ancestor_tags = (
                element.tag
                for element in self._open[:-9:-1]
                if element.tag
                in {*IMPLICITLY_CLOSED_TAGS[tag], "ul", "ol", "dl", "table"}
            )
            if (nearest_tag := next(ancestor_tags, None)) in IMPLICITLY_CLOSED_TAGS[
                tag
            ]:
                self._close(nearest_tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(self._element(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if (
            tag in BLOCK_TAGS
            or tag in NON_CONTENT_TAGS
            or tag == "a"
            or self._open[-1].tag not in BLOCK_TAGS
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append((data, self._open[-1], self._open_tags["a"] > 0))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _element(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        _, path, leaf, box_ids, depth, is_hidden = self._open[-1]
        if tag in LAYOUT_TAGS or tag == "td":
            self._boxes += 1
            box_ids = (self._boxes, box_ids[0])
            depth = depth + 1
            # Clear inherited hints: ancestors of <main> are just wrappers, and some sites wrap the page in a <form>.
            path &= ~{
                "main": BOILERPLATE_BITS | FLAG_BITS["header"],
                "article": FLAG_BITS["form"] | FLAG_BITS["in form"],
            }.get(tag, 0)
        path |= FLAG_BITS.get(f"in {tag}", 0) | _HINT_BITS.get(tag, 0)
        if attributes and tag not in ("html", "body"):
            names = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            for word in map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_LAYOUT_MODIFIER_PATTERN.sub("", names)),
            ):
                path |= (
                    _HINT_BITS.get(word)
                    or 1
                    << len(FLAG_BITS) + zlib.crc32(word.encode()) % HASHED_NAME_BITS
                )
            is_hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        return _Element(
            tag,
            path,
            FLAG_BITS.get(f"leaf {tag}", leaf),
            box_ids,
            depth,
            is_hidden or tag in NON_CONTENT_TAGS,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_count, 0):
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(fragment for fragment, _, _ in fragments).split())
        ):
            _, element, _ = max(
                fragments, key=lambda fragment: len(fragment[0].strip())
            )
            link_chars = sum(
                len(fragment.strip()) for fragment, _, is_link in fragments if is_link
            )
            # Separators between menu links, such as pipes and bullets, do not count as plain text.
            plain_chars = sum(
                len(fragment)
                for fragment, _, is_link in fragments
                if not is_link and _WORD_CHAR_PATTERN.search(fragment)
            )
            link_density = link_chars / max(1, link_chars + plain_chars)
            self.blocks.append(
                Block(
                    text,
                    element.path | element.leaf,
                    *element.boxes,
                    element.depth,
                    link_density,
                )
            )


def leaf_blocks(html: str | None) -> list[Block]:
    """Extract the visible text blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Very long numeric references can exceed Python's int conversion limit and are not valid code points anyway.
    parser.feed(re.sub(r"&#\d{100,};?", "\ufffd", html or "").removeprefix("\ufeff"))
    parser.close()
    return parser.blocks


def vectorize_blocks(pages: list[list[Block]]) -> list[np.ndarray]:
    """Return a matrix per page, one row per block: numeric features, tag path, hashed words. Pages must have blocks."""
    blocks = [block for page in pages for block in page]
    words = split_words(pa.array([block.text for block in blocks], pa.large_string()))
    buckets = (words.hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)[words.ids]
    counts = np.bincount(
        words.owners * WORD_BUCKETS + buckets, minlength=len(blocks) * WORD_BUCKETS
    )
    term_frequencies = counts.reshape(-1, WORD_BUCKETS) / (words.counts[:, None] + 4)
    bytes_per_path = PATH_BITS // 8 + 1
    packed = np.frombuffer(
        b"".join(block.path.to_bytes(bytes_per_path, "little") for block in blocks),
        np.uint8,
    )
    paths = np.unpackbits(
        packed.reshape(-1, bytes_per_path), axis=1, count=PATH_BITS, bitorder="little"
    )
    numeric_features = np.array(
        [row for page in pages for row in _compute_numeric_features(page)]
    ).reshape(-1, MEASURES)
    vectors = np.hstack([numeric_features, paths, term_frequencies], dtype=np.float32)
    return np.split(vectors, lengths_to_offsets([len(page) for page in pages])[1:])[:-1]


def _compute_numeric_features(page: list[Block]) -> list[tuple[float, ...]]:
    """Compute block features such as length, link density, container text size and changes from the previous block."""
    plain_chars = Counter()
    outer_plain_chars = Counter()
    block_counts = Counter(block.box for block in page)
    for block in page:
        plain_chars[block.box] += len(block.text) * (1 - block.link_share)
        outer_plain_chars[block.outer_box] += len(block.text) * (1 - block.link_share)
    max_chars = max(plain_chars.values()) + 1
    outer_max_chars = max(outer_plain_chars.values()) + 1
    boxes_with_h1 = {block.box for block in page if block.path & FLAG_BITS["in h1"]}
    return [
        (
            min(len(block.text).bit_length(), 10) / 3 - 2,
            2 * block.link_share,
            block.text[-1] in ".!?",
            "©" in block.text,
            2 * plain_chars[block.box] / max_chars,
            min(block_counts[block.box], 6) / 3,
            2 * outer_plain_chars[block.outer_box] / outer_max_chars,
            block.box in boxes_with_h1,
            block.outer_box in boxes_with_h1,
            block.path == prev_block.path,
            block.box == prev_block.box,
            block.depth > prev_block.depth,
            block.depth < prev_block.depth,
        )
        for prev_block, block in zip([page[0], *page], page)
    ]
