"""Generate labelled training pages for the block labeller from unlabelled HTML.

Pages with an article element are labelled from their markup. Most pages have none, so the sampled text is also used
to generate synthetic pages with random layouts and known labels. Their markup ranges from semantic tags to no hints
at all, which forces the network to use each block's context as well.
"""

import random
from collections.abc import Sequence
from html import escape

from hirelake.llm.html_blocks import (
    FLAG_BITS,
    BOILERPLATE_BITS,
    HEADINGS,
    HINTS,
    Block,
    leaf_blocks,
)

# Semantic HTML tag for each kind of region that has one.
REGION_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "article": "article",
    "content": "main",
}
HEADING_BITS = sum(FLAG_BITS[f"in {tag}"] for tag in HEADINGS)


def infer_labels_from_markup(page: Sequence[Block]) -> list[bool] | None:
    """Return a main-text label per block, or None if the page has no article text outside boilerplate regions."""

    def is_main(block: Block) -> bool:
        is_aside = block.path & FLAG_BITS["header"] or block.link_share > 0.8
        return bool(
            block.path & FLAG_BITS["in article"] and not block.path & BOILERPLATE_BITS
        ) and (bool(block.path & HEADING_BITS) or not is_aside)

    labels = list(map(is_main, page))
    return labels if any(labels) else None


class SyntheticPage:
    """A random article with surrounding boilerplate, generated from ``words``. Exposes ``blocks`` and ``labels``."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._draw = words, rng
        self._style = rng.choice(["tags", "tags", "names", "names", "nothing"])
        self._is_table = rng.random() < 0.12
        self._paragraph_tags = rng.choices(
            [["p"], ["div"], ["div", "p"], ["section", "p"]], [14, 3, 1, 2]
        )[0]
        self.labels: list[bool] = []
        top = self._furniture(
            ["notice", "header", "menu", "advert", "form", "sidebar"], 0.45
        )
        middle = self._furniture(["menu", "advert"], 0.15) + self._region(
            "article", self._article()
        )
        middle += self._furniture(["sidebar", "advert", "comments", "form"], 0.35)
        middle = self._region("content", middle) if rng.random() < 0.5 else middle
        body = (
            top
            + middle
            + self._furniture(["sidebar", "comments"], 0.25)
            + self._furniture(["footer"], 0.85)
        )
        body += self._furniture(["notice"], 0.2)
        self.blocks = leaf_blocks(
            f"<body>{self._box(body) if rng.random() < 0.4 else body}</body>"
        )

    def _article(self) -> str:
        rng = self._draw
        title = (
            self._block(rng.choice(["h1", "h1", "h1", "h2"]), 12, is_main=True)
            if rng.random() < 0.85
            else ""
        )
        title = self._region("header", title) if rng.random() < 0.15 else title
        parts = [self._paragraph(is_main=True)]
        for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 14])):
            if self._style != "nothing":
                parts.append(
                    self._furniture(["advert", "sidebar", "form", "notice"], 0.04)
                )
            parts.append(
                self._paragraph(is_main=True) if rng.random() < 0.7 else self._inset()
            )
            if rng.random() < 0.06:
                parts[-1] = self._box(parts[-1])
        text = "".join(parts)
        text = (
            self._region("content", text, may_use_tag=False)
            if rng.random() < 0.3
            else text
        )
        return (
            title
            + text
            + self._furniture(
                ["footer", "sidebar", "comments"], 0.12 * (self._style != "nothing")
            )
        )

    def _inset(self) -> str:
        outer, inner, count = self._draw.choice(
            [
                ("", "h2", 1),
                ("", "h2", 1),
                ("", "h3", 1),
                ("", "h4", 1),
                ("", "pre", 1),
                ("", "blockquote", 1),
            ]
            + [
                ("", "div", 2),
                ("ul", "li", 3),
                ("ol", "li", 4),
                ("blockquote", "p", 1),
                ("table tr", "td", 4),
            ]
            + [
                ("table tr", "th", 2),
                ("dl", "dt", 1),
                ("dl", "dd", 2),
                ("figure", "figcaption", 1),
            ]
        )
        html = "".join(
            self._block(inner, self._draw.choice([6, 25]), is_main=True)
            for _ in range(count)
        )
        return _wrap_in_tags(outer.split(), html)

    def _furniture(self, kinds: Sequence[str], probability: float) -> str:
        selected = [kind for kind in kinds if self._draw.random() < probability]
        if self._draw.random() < 0.3:
            self._draw.shuffle(selected)
        return "".join(self._region(kind, self._contents(kind)) for kind in selected)

    def _contents(self, kind: str) -> str:
        rng = self._draw
        html = ""
        if rng.random() < {"sidebar": 0.6, "comments": 0.6, "header": 0.4}.get(
            kind, 0.1
        ):
            html += self._block(
                "h1" if kind == "header" else rng.choice(["h2", "h3", "h4"]), 4
            )
        if kind == "comments":
            for _ in range(rng.randint(1, 5)):
                author = (
                    self._block(rng.choice(["div", "p", "h4"]), 3)
                    if rng.random() < 0.6
                    else ""
                )
                comment = author + self._paragraph()
                html += rng.choice(
                    [
                        self._box(comment),
                        self._region("article", comment),
                        f"<ol><li>{comment}</ol>",
                    ]
                )
        elif rng.random() < {
            "menu": 0.9,
            "sidebar": 0.5,
            "footer": 0.4,
            "header": 0.4,
        }.get(kind, 0.1):
            inner, outer = rng.choice(
                [("li", "ul"), ("li", "ul"), ("span", "div"), ("p", "div")]
            )
            for _ in range(rng.randint(1, 7)):
                html += f"<{outer}>{self._block(inner, 6, is_link=True)}</{outer}>"
        elif self._style != "nothing" and rng.random() < 0.4:
            html += "".join(self._paragraph() for _ in range(rng.randint(1, 3)))
        else:
            tag = rng.choice(["p", "span"])
            has_copyright = kind == "footer" and rng.random() < 0.6
            html += self._block(tag, 25, opening="© " * has_copyright)
        return html

    def _region(self, kind: str, html: str, may_use_tag: bool = True) -> str:
        if (
            self._style == "tags"
            and may_use_tag
            and kind in REGION_TAGS
            and self._draw.random() < 0.85
        ):
            return f"<{REGION_TAGS[kind]}>{html}</{REGION_TAGS[kind]}>"
        if self._style == "nothing":
            return (
                html
                if kind in ("menu", "article") and self._draw.random() < 0.25
                else self._box(html)
            )
        kinds = [self._draw.choice([kind, "content"]) if kind == "article" else kind]
        kinds += self._draw.choices([[], ["article"], ["content"]], [8, 1, 1])[0]
        return self._box(
            html, "-".join(HINTS[hint_kind].split()[0] for hint_kind in kinds)
        )

    def _box(self, html: str, css_class: str = "") -> str:
        tag = (
            "td"
            if self._is_table
            else self._draw.choice(["div", "div", "div", "section"])
        )
        noise = (
            "".join(self._draw.choices("bcdfgkqxz", k=3))
            for _ in range(self._draw.randint(0, 2))
        )
        return _wrap_in_tags(
            ["table", "tr"] * self._is_table,
            f'<{tag} class="{" ".join([css_class, *noise])}">{html}</{tag}>',
        )

    def _paragraph(self, is_main: bool = False) -> str:
        link = (
            f"<a>{self._run(2)}</a> {self._run(8)} "
            if self._draw.random() < 0.15
            else ""
        )
        *outer, inner = self._paragraph_tags
        max_words = self._draw.choice([8, 60, 60, 150] if is_main else [20, 60])
        return _wrap_in_tags(
            outer, self._block(inner, max_words, is_main, opening=link)
        )

    def _block(
        self,
        tag: str,
        max_words: int,
        is_main: bool = False,
        is_link: bool = False,
        opening: str = "",
    ) -> str:
        """Generate a block and record its label. Must be called in page order to keep the labels aligned."""
        self.labels.append(is_main)
        text = opening + self._run(max_words)
        return f"<{tag}><a>{text}</a></{tag}>" if is_link else f"<{tag}>{text}</{tag}>"

    def _run(self, max_words: int) -> str:
        start = self._draw.randrange(len(self._words))
        count = self._draw.randint(1, max_words)
        text = " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        )
        return escape(
            text + "." * (self._draw.random() < (0.8 if max_words > 12 else 0.3))
        )


def _wrap_in_tags(tags: Sequence[str], html: str) -> str:
    return "".join(
        [*(f"<{tag}>" for tag in tags), html, *(f"</{tag}>" for tag in reversed(tags))]
    )
