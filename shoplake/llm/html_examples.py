"""Bootstrap labelled training pages for an unannotated crawl.

Crawled pages with article markup are labelled automatically. Crawled text is also used to fill synthetic layouts
with semantic tags, named containers or no structural hints, so that the network does not overfit to one site.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from pyspark.sql import DataFrame

from shoplake.llm.html_blocks import Block, extract_leaf_blocks
from shoplake.llm.html_text import BlockLabeller, fit_block_labeller, sample_pages
from shoplake.llm.tasks import text_or_empty
from shoplake.session import create_literal_df

# Maps each boilerplate section to its semantic tag, common class names and a typical heading.
_BOILERPLATE_SECTIONS = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination tags",
        "Menu",
    ),
    "header": ("header", "header masthead topbar logo brand", "Welcome"),
    "footer": (
        "footer",
        "footer foot copyright legal contentinfo colophon",
        "Copyright © All rights reserved.",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget related recommended complementary share social",
        "Related",
    ),
    "notice": (
        "div",
        "cookie cookies consent notice alert modal popup gdpr hidden",
        "We use cookies",
    ),
    "advert": (
        "div",
        "ad ads advert advertisement banner promo sponsor sponsored",
        "Advertisement",
    ),
    "form": ("form", "newsletter subscribe signup login search", "Subscribe"),
    "comments": (
        "section",
        "comment comments replies reply discussion responses",
        "Comments",
    ),
}
_ARTICLE_NAMES = "article content entry main post story text body".split()
_LAYOUT_NAMES = "container wrapper page row col inner grid box site".split()
_WRAPPERS = (
    "{}",
    "<div class={name}>{}</div>",
    "<div>{}</div>",
    "<section>{}</section>",
    "<table><tr><td>{}</table>",
)
_CONTAINER_ITEM_TAGS = (
    ("ul", "li"),
    ("ol", "li"),
    ("table", "td"),
    ("section", "p"),
    ("figure", "figcaption"),
)
_BOILERPLATE_MARKERS = frozenset(
    ["nav", "header", "footer", "aside", "form", "button"]
    + [
        f".{name}"
        for _, names, _ in _BOILERPLATE_SECTIONS.values()
        for name in names.split()
    ]
)
_FALLBACK_WORDS = (
    "the a of and to in is was for on with as by it that from at this".split()
)


def fit_starter_labeller(
    pages: DataFrame,
    html_col: str = "html",
    sample_size: int = 200,
    num_synthetic_pages: int = 1200,
    seed: int = 0,
) -> BlockLabeller:
    """Train a block labeller on up to ``sample_size`` pages sampled from ``pages``, plus synthetic pages."""
    sample = sorted(
        sample_pages(
            pages.select(text_or_empty(html_col).alias("html")), sample_size
        ).collect()
    )
    parsed_pages = [(page, extract_leaf_blocks(page)) for (page,) in sample]
    examples = [
        (page, text)
        for page, blocks in parsed_pages
        if (text := _extract_article_from_markup(blocks))
    ]
    words = [
        word
        for _, blocks in parsed_pages
        for block in blocks
        for word in block.text.split()
        if len(word) < 40
    ]
    generator = SyntheticPageGenerator(words + _FALLBACK_WORDS, seed)
    examples += [generator.page() for _ in range(num_synthetic_pages)]
    labelled_df = create_literal_df(
        pages.sparkSession, examples, "html string, text string"
    )
    return fit_block_labeller(labelled_df, sample_size + num_synthetic_pages, seed=seed)


def _extract_article_from_markup(blocks: Sequence[Block]) -> str:
    article_blocks = (block for block in blocks if "article" in block.path)
    return "\n".join(
        block.text
        for block in article_blocks
        if not (block.path & _BOILERPLATE_MARKERS) - {"header"}
    )


class SyntheticPageGenerator:
    """Generate random page layouts filled with the given words."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words, self._random = words, Random(seed)

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        rng, lines = self._random, []
        style = rng.choices(["semantic", "named", "bare"], [9, 8, 3])[0]

        def sample_sections(*sections: str) -> str:
            selected = rng.sample(sections, rng.randint(0, len(sections)))
            return "".join(self._surrounding(section, style) for section in selected)

        content = sample_sections("sidebar") * rng.randint(0, 1)
        if rng.random() < 0.95:
            content += self._article(style, lines)
        content += sample_sections("comments") + sample_sections(
            "sidebar", "advert", "form"
        )
        body = (
            sample_sections("header", "menu", "notice", "advert")
            + self._wrapped(content)
            + sample_sections("footer", "notice")
        )
        template = rng.choices(
            ["<html><body>{}</body></html>", "{}", "<html><body><form>{}</form>"],
            [16, 2, 1],
        )[0]
        return template.format(self._wrapped(body)), "\n".join(lines)

    def _article(self, style: str, lines: list[str]) -> str:
        rng = self._random

        def make_block(tag: str, max_words: int) -> str:
            lines.append(self._text(max_words))
            first, space, rest = escape(lines[-1]).partition(" ")
            has_link = rest.count(" ") > 3 and rng.random() < 0.2
            return f"<{tag}>{f'<a href=/>{first}</a>' if has_link else first}{space}{rest}</{tag}>"

        parts = (
            [make_block(rng.choice(["h1", "h1", "h2"]), 12)]
            if rng.random() < 0.85
            else []
        )
        if parts and style == "semantic" and rng.random() < 0.2:
            parts = [f"<header>{parts[0]}</header>"]
        tag = (
            "article"
            if "<header>" in "".join(parts)
            else rng.choice(["article", "article", "main"])
        )
        for kind in [
            "p",
            *rng.choices(
                ["p", "heading", "group", "aside"], [14, 2, 2, 2], k=rng.randint(0, 12)
            ),
        ]:
            if kind == "p":
                parts.append(
                    make_block(
                        rng.choices(["p", "div", "blockquote", "pre"], [16, 2, 1, 1])[
                            0
                        ],
                        80,
                    )
                )
            elif kind == "heading":
                parts.append(
                    make_block(rng.choice(["h2", "h3", "h4"]), 8) + make_block("p", 80)
                )
            elif kind == "group":
                outer_tag, inner_tag = rng.choice(_CONTAINER_ITEM_TAGS)
                items = "".join(
                    make_block(inner_tag, 12) for _ in range(rng.randint(1, 4))
                )
                parts.append(
                    f"<{outer_tag}>{f'<tr>{items}</tr>' if outer_tag == 'table' else items}</{outer_tag}>"
                )
            elif style != "bare":
                parts.append(
                    self._surrounding(
                        rng.choice([s for s in _BOILERPLATE_SECTIONS if s != "header"]),
                        style,
                    )
                )
        return self._element(tag, _ARTICLE_NAMES, "".join(parts), style)

    def _surrounding(self, section: str, style: str) -> str:
        rng, (tag, class_names, heading) = self._random, _BOILERPLATE_SECTIONS[section]
        links = [
            f"<a href=/>{escape(self._text(3))}</a>" for _ in range(rng.randint(2, 6))
        ]
        paragraphs = [
            f"<p>{escape(self._text(60))}</p>" for _ in range(rng.randint(1, 3))
        ]
        titled_content = f"<h3>{heading}</h3>" + "".join(
            f"<div>{paragraph}</div>" for paragraph in paragraphs
        )
        phrase = " ".join(rng.sample([heading, escape(self._text(4))], 2))
        variants = [
            f"<ul><li>{'<li>'.join(links)}</ul>",
            rng.choice([" ", " | "]).join(links),
            titled_content,
            phrase,
        ]
        if style != "bare":
            inner_tag = rng.choice(
                [
                    "h1",
                    "h2",
                    "h4",
                    "div",
                    "li",
                    "article",
                    "label",
                    "button",
                    "blockquote",
                ]
            )
            variants += [escape(self._text(30)), "".join(paragraphs)]
            variants.append(
                f"<{inner_tag}>{escape(self._text(9))}{paragraphs[0]}</{inner_tag}>"
            )
            variants += [
                f"<h1>{escape(self._text(4))}</h1>{rest}"
                for rest in ("", *variants[:2])
                if section == "header"
            ]
        return self._element(tag, class_names.split(), rng.choice(variants), style)

    def _element(
        self, tag: str, class_names: Sequence[str], content: str, style: str
    ) -> str:
        rng = self._random
        if style == "bare":
            return f"<div>{content}</div>"
        tag = tag if style == "semantic" else "div"
        class_name = rng.choice(class_names) + rng.choice(
            ["", "", "-" + rng.choice(_LAYOUT_NAMES + _ARTICLE_NAMES)]
        )
        has_class = tag in ("div", "section") or rng.random() < 0.3
        return f"<{tag}{f' class={class_name}' * has_class}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        class_name = self._random.choice(_LAYOUT_NAMES + ["content", "main"])
        return self._random.choices(_WRAPPERS, [10, 6, 2, 1, 1])[0].format(
            content, name=class_name
        )

    def _text(self, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=1 + int(max_words * self._random.random() ** 2)
            )
        )
