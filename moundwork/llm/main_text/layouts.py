"""Generate labelled synthetic training pages from common website layouts.

The model uses only structural features, so all text is a single repeated placeholder word. Sites
vary in how informative their markup is: some use semantic elements, some use descriptive class
names, and some use neither, leaving text density and position as the only signals.
"""

import math
from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from moundwork.llm.main_text.dom import HINT_GROUPS, LABEL_ATTRIBUTE
from moundwork.llm.support.tasks import map_batches


def composed_pages(
    spark: SparkSession, num_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate an ``html`` column of pages for ``train_extractor``, deterministic for each seed."""

    def generate_pages(batch: pa.RecordBatch) -> list:
        return [
            [
                _SyntheticSite(f"{seed}/{page_id}").page()
                for page_id in batch["id"].to_pylist()
            ]
        ]

    return map_batches(spark.range(num_pages), generate_pages, "html string")


class _SyntheticSite(Random):
    """Seeded page generator that simulates one site's markup conventions."""

    def page(self) -> str:
        self.semantic = self.choice([0, 0.5, 1, 1])
        self.named = self.choice([0, 0.7, 1, 1])
        top = self.some(
            self.notice, self.header, self.menu, self.menu, self.advert, chance=0.45
        )
        after_article = self.some(
            self.teasers, self.comments, self.form, self.advert, chance=0.25
        )
        main_column = self.wrapped(
            self.some(self.article, chance=0.95) + after_article, "main"
        )
        sidebar = self.some(self.sidebar, chance=0.35)
        columns = self.sample([main_column, sidebar], 2)
        if self.happens(0.08):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        bottom = self.some(self.footer, chance=0.85) + self.some(
            self.notice, chance=0.15
        )
        body = self.wrapped(top + self.wrapped("".join(columns), "div") + bottom, "div")
        return f"<html><body>{f'<form>{body}</form>' if self.happens(0.03) else body}</body></html>"

    def article(self) -> str:
        title = self.some(lambda: f"<h1>{self.words(7)}</h1>", chance=0.85)
        if self.happens(0.2):
            title += (
                f'<div class="byline" {LABEL_ATTRIBUTE}="other">{self.words(4)}</div>'
            )
        if self.happens(0.2 * self.semantic):
            title = f"<header>{title}</header>"
        tag = self.choice(["p", "p", "p", "p", "div"])
        median_words = self.choice([10, 40, 80])
        blocks = [self.block(tag, median_words) for _ in range(self.count(4))]
        for build_boilerplate in (
            self.advert,
            self.advert,
            self.teasers,
            self.form,
            self.notice,
        ):
            if self.happens(0.12 * self.named):
                blocks.insert(self.randint(0, len(blocks)), build_boilerplate())
        body = "".join(blocks)
        if self.happens(0.3):
            body = self.section("section", "content", body, label="main")
        after_body = self.some(self.footer, self.comments, chance=0.1 * self.named)
        container_tag = "article" if self.happens(0.8) else "main"
        return self.section(
            container_tag, "content", title + body + after_body, label="main"
        )

    def block(self, tag: str, median_words: int) -> str:
        if self.happens(0.75):
            link = self.some(self.link, chance=0.2)
            return f"<{tag}>{self.words(median_words)}{link}</{tag}>"
        table_row = f"<tr><td>{self.words(2)}</td><td>{self.words(3)}</td></tr>"
        variants = [
            f"<h2>{self.words(4)}</h2>",
            f"<h2>{self.words(4)}</h2><p>{self.words(median_words)}</p>",
            f"<section><h3>{self.words(4)}</h3><p>{self.words(median_words)}</p></section>",
            f"<ul>{''.join(f'<li>{self.words(8)}</li>' for _ in range(self.count(3)))}</ul>",
            f"<blockquote><p>{self.words(25)}</p></blockquote>",
            f"<pre>{self.words(20)}</pre>",
            f"<table>{table_row * self.count(2)}</table>",
            self.words(median_words),
        ]
        return self.choice(variants)

    def header(self) -> str:
        tag = self.choice(["div", "div", "p", "h2", "h1"])
        site_name = (
            f"<{tag}>{self.link() if self.happens(0.6) else self.words(2)}</{tag}>"
        )
        extras = self.some(lambda: f"<p>{self.words(6)}</p>", self.menu, chance=0.4)
        return self.section("header", "header", site_name + extras)

    def menu(self) -> str:
        return self.section("nav", "navigation", self.links(1))

    def notice(self) -> str:
        return self.section(
            "div", "notice", self.sentence(18) + self.some(self.link, chance=0.5)
        )

    def advert(self) -> str:
        content = self.sentence(9) if self.happens(0.7 * self.named) else self.link(7)
        return self.section(self.choice(["div", "div", "aside"]), "advert", content)

    def teasers(self) -> str:
        heading = self.some(lambda: f"<h3>{self.words(2)}</h3>", chance=0.6)
        if self.happens(0.6):
            return self.section("aside", "extras", heading + self.links(6))
        cards = (
            f"<h4>{self.link(6)}</h4>{self.sentence(18)}" for _ in range(self.count(2))
        )
        cards_html = "".join(self.section("article", "content", card) for card in cards)
        return self.section("aside", "extras", heading + cards_html)

    def sidebar(self) -> str:
        parts = self.some(
            self.teasers, self.advert, lambda: self.sentence(35), chance=0.4
        )
        return self.section("aside", "margin", parts + self.links(3))

    def comments(self) -> str:
        def build_comment() -> str:
            author = f"<div>{self.link() if self.happens(0.5) else self.words(2)}</div>"
            body = "".join(self.sentence(35) for _ in range(self.count(1)))
            content = self.some(lambda: author, chance=0.7) + body
            return self.section(
                tag, self.choice(["comments", "comments", "content"]), content
            )

        tag = self.choice(["article", "div", "li"])
        heading = self.some(lambda: f"<h3>{self.words(2)}</h3>", chance=0.7)
        thread = "".join(build_comment() for _ in range(self.count(2)))
        return self.section("section", "comments", heading + thread)

    def form(self) -> str:
        fields = f"{self.sentence(10)}<label>{self.words(2)}<input></label>"
        return f'<form {LABEL_ATTRIBUTE}="other">{fields}</form>'

    def footer(self) -> str:
        links = self.some(lambda: self.links(1), chance=0.4)
        return self.section("footer", "margin", links + self.sentence(12))

    def section(self, tag: str, hint: str, content: str, label: str = "other") -> str:
        """Build a labelled element, using semantic tags and class hints at this site's rates."""
        tag = tag if self.happens(self.semantic) else "div"
        use_hint = self.happens(
            self.named if tag in ("div", "section", "li") else self.named / 2
        )
        class_name = self.choice(HINT_GROUPS[hint].split()) if use_hint else "box"
        return (
            f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{label}">{content}</{tag}>'
        )

    def wrapped(self, content: str, tag: str) -> str:
        """Wrap content in zero or more layout containers, whose class names may be misleading."""
        while self.happens(0.35):
            tag = tag if self.happens(self.semantic) else "div"
            class_names = [
                "row",
                "row",
                "row",
                "content",
                "main",
                "with-sidebar",
                "nav-closed",
            ]
            class_name = self.choice(class_names) if self.happens(self.named) else "box"
            content = f'<{tag} class="{class_name}">{content}</{tag}>'
            tag = "div"
        return content

    def links(self, median_words: int) -> str:
        links = [self.link(median_words) for _ in range(1 + self.count(2))]
        if self.happens(0.4):
            return " | ".join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def link(self, median_words: int = 2) -> str:
        return f'<a href="/">{self.words(median_words)}</a>'

    def sentence(self, median_words: int) -> str:
        text = self.words(median_words)
        return f"<p>{text}</p>" if self.happens(0.6) else text

    def words(self, median_words: int) -> str:
        return "lorem " * self.count(median_words)

    def count(self, median: int) -> int:
        return max(1, round(self.lognormvariate(math.log(median), 0.9)))

    def some(self, *builders: Callable[[], str], chance: float) -> str:
        return "".join(build() for build in builders if self.happens(chance))

    def happens(self, chance: float) -> bool:
        return self.random() < chance
