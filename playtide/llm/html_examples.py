"""Synthetic training data for the default block classifier.

Each page surrounds an article with typical boilerplate. Sections are marked by semantic tags, by class names or not
at all, so the tree must learn to rely on word counts and link density when the markup is uninformative.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_STYLES = ("tags", "names", "anonymous", "tags", "names", "anonymous", "mixed", "flat")
_ARTICLE_WORDS = "the river rose over night and the town council met early to plan a new bridge by its mill".split()
_BOILERPLATE_WORDS = "home shop offers sign up today read more about our terms thanks great post follow us online".split()


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = 240, first_seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of synthetic pages with their `html` and expected `main_text`."""
    seeds = range(first_seed, first_seed + num_pages)
    pages = [
        _SyntheticPage(random.Random(seed), _STYLES[seed % len(_STYLES)]).build()
        for seed in seeds
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*pages, strict=True)), names=["html", "main_text"])
    )


class _SyntheticPage:
    def __init__(self, rng: random.Random, style: str):
        self.chance = rng
        self.style = style
        self.main_text = []

    def build(self) -> tuple[str, str]:
        main_html = "".join(
            [*self._some(self._advert()), self._article(), *self._extras()]
        )
        if self.style != "flat" and self.chance.random() < 0.5:
            main_html = self._part("main", "content", main_html)
        parts = [
            self._part("header", "header", self._links(1, 1) + self._note(2, 8)),
            self._part("nav", "menu", self._links(3, 9)),
            *self._some(self._part("div", "cookie-notice", self._note(8, 35))),
            main_html,
            self._part("footer", "footer", self._links(0, 4) + self._note(3, 25)),
        ]
        return f"<html><body>{''.join(parts)}</body></html>", "\n".join(self.main_text)

    def _extras(self) -> list[str]:
        return self._some(
            self._part(
                "aside",
                "sidebar",
                f"<h3>{self._filler(1, 3)}</h3>{self._note(5, 45)}{self._links(2, 7)}",
            ),
            self._part(
                "section",
                "comments",
                "".join(self._comment() for _ in range(self.chance.randint(1, 5))),
            ),
            self._advert(),
            f"<form><label>{self._filler(2, 12)}</label><input></form>",
        )

    def _some(self, *parts: str) -> list[str]:
        return [part for part in parts if self.chance.random() < 0.6]

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        style = self.style
        if style == "mixed":
            style = (
                "tags"
                if tag in ("article", "main")
                else self.chance.choice(["tags", "anonymous", "anonymous"])
            )
        if style == "tags":
            return f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        if style == "flat" and (tag == "article" or self.chance.random() < 0.5):
            return inner_html
        return f'<div class="{class_name if style == "names" else "box"}">{inner_html}</div>'

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.chance.choices(
                _BOILERPLATE_WORDS, k=self.chance.randint(min_words, max_words)
            )
        )

    def _note(self, min_words: int, max_words: int) -> str:
        link = (
            f' <a href="/">{self._filler(1, 4)}</a>'
            if self.chance.random() < 0.25
            else ""
        )
        return f"<p>{self._filler(min_words, max_words)}{link}</p>"

    def _links(self, min_links: int, max_links: int) -> str:
        max_words = self.chance.choice([1, 2, 9])
        num_links = self.chance.randint(min_links, max_links)
        links = [
            f'<a href="/">{self._filler(1, max_words)}</a>' for _ in range(num_links)
        ]
        return (
            f"<p>{' | '.join(links)}</p>"
            if self.chance.random() < 0.3
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _advert(self) -> str:
        return self._part(
            "div",
            "advert",
            self._note(1, 20) if self.style == "flat" else self._filler(1, 20),
        )

    def _comment(self) -> str:
        author = self.chance.choice(["", self._note(1, 3), self._links(1, 1)])
        return f"<div>{author}{self._note(3, 120)}</div>"

    def _own(self, tag: str, max_words: int) -> str:
        """Generate an article block, occasionally with a link, and append its text to `main_text`."""
        words = self.chance.choices(_ARTICLE_WORDS, k=self.chance.randint(1, max_words))
        self.main_text.append(" ".join(words))
        num_linked = (
            min(self.chance.randint(1, 6), len(words) * 3 // 4)
            if self.chance.random() < 0.25
            else 0
        )
        return f'<{tag}><a href="/">{" ".join(words[:num_linked])}</a> {" ".join(words[num_linked:])}</{tag}>'

    def _article(self) -> str:
        parts = [self._own("h1", 14)] if self.chance.random() < 0.85 else []
        nesting_prob = self.chance.choice([0, 0.5, 1]) if self.style != "flat" else 0
        max_lengths = (
            self.chance.choice([[4, 30], [4, 30, 90, 200]])
            if self.style != "flat"
            else [4, 90, 200]
        )
        for _ in range(self.chance.choice([1, 1, 1, 2, 3, 8])):
            section = [self._own("h2", 8)] if len(parts) > 1 else []
            section += [
                self._own("p", self.chance.choice(max_lengths))
                for _ in range(self.chance.randint(1, 5))
            ]
            if self.chance.random() < 0.2:
                section.append(
                    f"<ul>{''.join(self._own('li', 12) for _ in range(3))}</ul>"
                )
            if self.chance.random() < 0.2 and self.style in ("tags", "names"):
                section.append(self._advert())
            separator = self.chance.choice(["", "", "</div><div>"])
            parts.append(
                f"<div>{separator.join(section)}</div>"
                if self.chance.random() < nesting_prob
                else "".join(section)
            )
        if self.chance.random() < 0.3:
            parts.append(self._part("div", "related", self._links(3, 5)))
        if self.chance.random() < 0.3 and self.style in ("tags", "names"):
            parts += self._extras()
        return self._part("article", "post", "".join(parts))
