"""Training data for an unlabelled crawl: each page's `html` and its main `text`, one line per block.

Pages that wrap their article in a landmark element are labelled from that markup. An extractor trained
on those alone would not generalise to other pages, so the crawl's text is also used to generate
synthetic pages with random layouts, whose main text is known by construction.
"""

import random
import zlib
from collections.abc import Iterator, Sequence
from html import escape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.html_blocks import parse_page
from tillhouse.llm.html_features import BIT, PART_NAMES, extract_block_features
from tillhouse.llm.tasks import Columns, map_tables, store

_LANDMARK_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def bootstrap_labels(
    pages: DataFrame, sample_size: int = 300, num_layouts: int = 1800
) -> DataFrame:
    """Label up to `sample_size` hash-sampled `html` pages and generate about `num_layouts` synthetic ones."""
    sample = store(
        pages.select("html")
        .filter(F.col("html") != "")
        .orderBy(F.xxhash64("html"))
        .limit(sample_size)
    )
    num_variants = -(-num_layouts // max(sample.count(), 1))

    def label_pages(table: pa.Table) -> Columns:
        labelled = [
            page
            for html in table["html"].to_pylist()
            for page in _generate_labelled_pages(html, num_variants)
        ]
        return [html for html, _ in labelled], [
            "\n".join(lines) for _, lines in labelled
        ]

    return map_tables(sample, label_pages, "html string, text string")


def _generate_labelled_pages(
    html: str, num_variants: int
) -> Iterator[tuple[str, list[str]]]:
    page = parse_page(html)
    texts = [text for text, _, _ in page.blocks]
    if landmark_texts := [
        text
        for text, bits in zip(texts, extract_block_features(page))
        if bits & BIT["in landmark"]
    ]:
        yield html, landmark_texts
    words = " ".join(texts).split()
    rng = random.Random(zlib.crc32(html.encode()))
    for _ in range(num_variants if words else 0):
        layout = _Layout(words, rng)
        yield layout.page(), layout.main_lines


class _Layout:
    """A random synthetic page whose sections are marked by landmark tags or class names, or left unmarked."""

    def __init__(self, words: Sequence[str], rng: random.Random):
        self._words, self._rng = words, rng
        self._style = rng.choice(["landmarks", "names", "plain"])
        self._paragraph_tag = rng.choice(["p", "p", "p", "div"])
        self.main_lines: list[str] = []

    def page(self) -> str:
        unmarked_prob = 0.2 if self._style == "landmarks" else 0
        above = self._some(
            ["notice", "header", "menu", "advert", "sidebar"], 0.6, unmarked_prob
        )
        below = self._some(
            ["sidebar", "advert", "comments", "form", "footer", "notice"],
            0.6,
            unmarked_prob,
        )
        return f"<html><body>{above}{self._story()}{below}</body></html>"

    def _story(self) -> str:
        rng = self._rng
        headline_tag = rng.choice(["h1", "h1", "h1", "h2", self._paragraph_tag])
        headline = (
            f"<{headline_tag}>{self._main(1, 12)}</{headline_tag}>"
            if rng.random() < 0.85
            else ""
        )
        # Without markup, only length identifies the article, so a very short one would just add label noise.
        body = ""
        sizes = [3, 4, 6] if self._style == "plain" else [1, 2, 3, 6]
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            section = "".join(
                self._passage() + self._inset(0.03) for _ in range(rng.choice(sizes))
            )
            body += rng.choice(
                ["{}", "{}", "{}", "<div>{}</div>", "<section>{}</section>"]
            ).format(section)
        body = self._inset(0.03) + body + self._inset(0.1)
        if self._style == "plain" and rng.random() < 0.15:
            return headline + body
        if self._style != "landmarks":
            return self._wrapped("content", headline + body)
        landmark = rng.choice(
            [
                "<article>{}</article>",
                "<main>{}</main>",
                "<main><article>{}</article></main>",
            ]
        )
        is_headline_outside = headline_tag == "h1" and rng.random() < 0.1
        return (
            headline + landmark.format(body)
            if is_headline_outside
            else landmark.format(headline + body)
        )

    def _passage(self) -> str:
        rng = self._rng
        kind = rng.choices(
            ["long", "short", "linked", "heading", "items"], [10, 3, 2, 2, 2]
        )[0]
        if kind == "linked" and self._style != "plain" and rng.random() < 0.4:
            return f'<p><a href="/">{self._main(1, 12)}</a></p>'
        if kind == "linked":
            before = self._phrase(3, 30)
            link = self._phrase(1, 5)
            after = self._phrase(3, 30)
            self.main_lines.append(f"{before} {link} {after}")
            return f'<p>{escape(before)} <a href="/">{escape(link)}</a> {escape(after)}</p>'
        if kind == "items":
            outer, inner = rng.choice(
                [("ul", "<li>"), ("ol", "<li>"), ("table", "<tr><td>"), ("dl", "<dd>")]
            )
            return f"<{outer}>{''.join(inner + self._main(1, 15) for _ in range(rng.randint(2, 4)))}</{outer}>"
        tags = (
            ["h2", "h3", "h4"]
            if kind == "heading"
            else [*[self._paragraph_tag] * 8, "div", "blockquote", "pre"]
        )
        tag = rng.choice(tags)
        return f"<{tag}>{self._main(15, 90) if kind == 'long' else self._main(1, 12)}</{tag}>"

    def _inset(self, include_prob: float) -> str:
        """Generate boilerplate inside the article, where only markup distinguishes it from the main text."""
        parts = [
            "advert",
            "sidebar",
            "form",
            "notice",
            "menu",
            "header",
            "footer",
            "comments",
            "hidden",
        ]
        return "" if self._style == "plain" else self._some(parts, include_prob)

    def _some(
        self, parts: Sequence[str], include_prob: float, unmarked_prob: float = 0
    ) -> str:
        rng = self._rng
        boilerplate = [
            (part, self._side(part)) for part in parts if rng.random() < include_prob
        ]
        return "".join(
            (
                f"<div>{inner_html}</div>"
                if rng.random() < unmarked_prob
                else self._wrapped(part, inner_html)
            )
            for part, inner_html in boilerplate
        )

    def _side(self, part: str) -> str:
        rng = self._rng
        links = [
            f'<a href="/">{escape(self._phrase(1, rng.choice([2, 8])))}</a>'
            for _ in range(rng.randint(2, 5))
        ]
        link_list = rng.choice(
            ["<ul><li>" + "<li>".join(links) + "</ul>", " | ".join(links)]
        )
        heading = f"<{rng.choice(['h2', 'h3'])}>{escape(self._phrase(1, 3))}</h2></h3>"

        def render_line(max_words: int) -> str:
            return rng.choice(["<p>{}</p>", "<div>{}</div>"]).format(
                escape(self._phrase(2, max_words))
            )

        if part == "comments":
            return heading + "".join(
                f"<div>{render_line(3)}{render_line(50)}</div>"
                for _ in range(rng.randint(1, 3))
            )
        return {
            "menu": link_list,
            "header": render_line(4) + rng.choice(["", link_list]),
            "sidebar": heading
            + rng.choice([link_list, render_line(40), render_line(40) + link_list]),
            "footer": rng.choice(["", link_list])
            + rng.choice(["", "&copy; "])
            + escape(self._phrase(2, 20)),
        }.get(part) or render_line(35)

    def _wrapped(self, part: str, inner_html: str) -> str:
        rng = self._rng
        if part == "hidden":
            return f"<div hidden>{inner_html}</div>"
        if self._style == "landmarks" and part in _LANDMARK_TAGS and rng.random() < 0.8:
            return f"<{_LANDMARK_TAGS[part]}>{inner_html}</{_LANDMARK_TAGS[part]}>"
        opening, closing = rng.choice(
            [*[("div", "div")] * 6, ("section", "section"), ("table><tr><td", "table")]
        )
        if self._style == "plain":
            return f"<{opening}>{inner_html}</{closing}>"
        class_name = rng.choice(["", "", "post-"]) + rng.choice(
            PART_NAMES[part].split()
        )
        return f'<{opening} class="{class_name}">{inner_html}</{closing}>'

    def _main(self, min_words: int, max_words: int) -> str:
        self.main_lines.append(self._phrase(min_words, max_words))
        return escape(self.main_lines[-1])

    def _phrase(self, min_words: int, max_words: int) -> str:
        start = self._rng.randrange(len(self._words))
        count = self._rng.randint(min_words, max_words)
        phrase = " ".join(
            self._words[(start + offset) % len(self._words)] for offset in range(count)
        )
        return phrase + self._rng.choice(["", "."])
