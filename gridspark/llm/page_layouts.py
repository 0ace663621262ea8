"""Generate labelled training pages by placing corpus text in synthetic layouts.

No single feature leaks the label. Boilerplate class names also appear on wrappers and articles,
teasers and comments use the same markup as the article, and some pages have no informative markup at all.
"""

from html import escape
from random import Random

from gridspark.llm.html_blocks import Page, parse_page

# Common CSS class tokens, grouped by the type of element they usually identify.
ARTICLE_CLASSES = "article content entry main post story text body prose blog".split()
NAVIGATION_CLASSES = "nav navbar navigation menu header masthead banner topbar toolbar breadcrumb breadcrumbs search".split()
FOOTER_CLASSES = "footer copyright colophon contentinfo legal pagination pager".split()
SIDEBAR_CLASSES = "sidebar aside widget widgets complementary rail related recommended teaser trending popular".split()
ADVERT_CLASSES = "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promoted".split()
NOTICE_CLASSES = """cookie cookies consent gdpr notice alert popup modal newsletter subscribe subscription signup login
    paywall""".split()
METADATA_CLASSES = "share sharing social meta byline tags toc".split()
COMMENT_CLASSES = "comment comments reply replies respond responses discussion disqus thread feedback".split()
BOILERPLATE_CLASSES = (
    NAVIGATION_CLASSES
    + FOOTER_CLASSES
    + SIDEBAR_CLASSES
    + ADVERT_CLASSES
    + NOTICE_CLASSES
    + METADATA_CLASSES
    + COMMENT_CLASSES
)
POSITION_CLASSES = (
    "site page top bottom left right primary secondary global user js".split()
)
CONTAINER_CLASSES = "area list box block wrap wrapper container inner section row col column layout grid item slot".split()
STYLE_CLASSES = "lead intro highlight quote note caption title headline summary code math name".split()
# Templates for modifier classes, which describe an element's state rather than its role.
STATE_CLASS_TEMPLATES = """has-{} with-{} no-{} without-{} show-{} hide-{} is-{} tag-{} category-{} topic-{} layout-{}
    {}-open {}-closed {}-enabled {}-disabled {}-active {}-visible {}-free content-{}-wrap""".split()
BOILERPLATE_PHRASES = """Home|About us|Contact|Privacy policy|All rights reserved|© 2024|Advertisement|Buy now|Share this
|Read more|Reply|Subscribe to our newsletter|We use cookies|Sign in|Next|Related articles""".split(
    "|"
)
# Sentinel prepended to each article fragment during generation and stripped before the page reaches the network.
ARTICLE_MARKER = ""


def generate_synthetic_page(
    tokenized_paragraphs: list[list[str]], rng: Random
) -> tuple[Page, list[bool]]:
    """Build a page from tokenized paragraphs and return it with one label per leaf, true for article text."""
    page = parse_page(_LayoutGenerator(tokenized_paragraphs, rng).page())
    leaves = [
        leaf._replace(text=leaf.text.replace(ARTICLE_MARKER, ""))
        for leaf in page.leaves
    ]
    return page._replace(leaves=leaves), [
        ARTICLE_MARKER in leaf.text for leaf in page.leaves
    ]


class _LayoutGenerator:
    def __init__(self, tokenized_paragraphs: list[list[str]], rng: Random):
        self.prose = tokenized_paragraphs
        self.random = rng
        self.pick = rng.choice
        self.semantic, self.clutter = self.pick([0, 0.5, 1]), self.pick(
            [0, 0.25, 0.25, 0.5, 1, 1]
        )
        self.marked = self.pick(
            ["article", "article", "main", "class", "class", None, None]
        )
        # Probability that boilerplate outside the article has no class name, or an out-of-vocabulary one.
        self.nameless = self.pick([0.1, 0.25, 0.9])

    def page(self) -> str:
        if self.chance(0.03):
            navbar = self.tag(
                self.pick(["nav", "div", "header"]),
                self.links(),
                self.name(NAVIGATION_CLASSES) * self.chance(0.4),
            )
            return self.wrapped(
                navbar + self.some(1, lambda: self.tag("footer", self.words(8)))
            )
        if not self.marked and self.chance(0.25):
            return self.wrapped(self.plain_parts())
        main_column = (
            self.maybe(1, self.inset) * self.chance(0.3)
            + self.article()
            + self.maybe(2, self.afterword)
        )
        if self.marked == "article" and self.chance(0.3):
            main_column += self.stranger()
        if self.marked in ("article", "class") and self.chance(0.5):
            main_column = (
                self.tag("main", main_column)
                if self.chance(0.6)
                else self.tag("div", main_column, self.name(ARTICLE_CLASSES))
            )
        columns = [
            self.maybe(1, self.sidebar) * self.chance(0.6),
            self.wrapped(main_column),
            self.maybe(2, self.sidebar),
        ]
        if self.chance(0.15):
            columns.insert(self.pick([0, 3]), self.links())
            columns = [
                self.tag(
                    "table",
                    self.tag(
                        "tr", "".join(self.tag("td", cell) for cell in columns if cell)
                    ),
                )
            ]
        header = self.maybe(
            3,
            lambda: self.outer(
                NAVIGATION_CLASSES + ADVERT_CLASSES + NOTICE_CLASSES,
                "nav header form dialog",
            ),
        )
        footer = self.maybe(
            2,
            lambda: self.outer(
                FOOTER_CLASSES + ADVERT_CLASSES + NOTICE_CLASSES,
                "footer footer nav form",
            ),
        )
        body = self.wrapped(header + self.wrapped("".join(columns)) + footer)
        return (
            self.tag("html", self.tag("body", body, self.states()))
            if self.chance(0.6)
            else body
        )

    def plain_parts(self) -> str:
        """Render navigation bars and an article as plain sibling elements with the same tag, like a comment list."""
        tag = self.pick(["div", "div", "section"])

        def render_navbar() -> str:
            return self.tag(tag, self.links() if self.chance(0.6) else self.words(6))

        article = self.tag(
            tag, self.tag("p", self.own(300, 15)) + self.some(4, self.passage)
        )
        return self.some(2, render_navbar) + article + self.some(3, render_navbar)

    def article(self) -> str:
        title = self.tag(
            self.pick(["h1"] * 4 + ["h2", "h3"]), self.own(12), self.own_name()
        ) * self.chance(0.7)
        if title and self.marked and self.chance(0.2):
            title = self.tag(
                "header",
                title + self.some(1, lambda: self.furniture(METADATA_CLASSES)),
                self.own_name("header"),
            )
        num_passages = self.pick(
            [0, 1, 1, 2, 2, 3, 4, 6, 40 if self.chance(0.2) else 9]
        )
        lead = (
            self.own(self.pick([4, 300, 300]))
            if self.marked or not self.clutter
            else self.own(300, 15)
        )
        parts = [self.tag("p", lead) if self.chance(0.9) else f"<br>{lead}<br>"]
        parts += [self.passage() for _ in range(num_passages)] + [
            self.inset() for _ in range(self.pick([0, 0, 1, 2]))
        ]
        body = "".join(self.random.sample(parts, len(parts)))
        if title and self.marked and self.chance(0.15):
            body = self.built(title, body)
        else:
            body = title + (
                self.tag("div", body, self.name(ARTICLE_CLASSES))
                if self.marked and self.chance(0.3)
                else body
            )
        body += self.comments() * self.chance(0.2)
        if not self.marked:
            return (
                self.tag(self.pick(["div", "section"]), body)
                if self.chance(0.7)
                else body
            )
        # A CMS may also put a boilerplate class such as "widget" or "promoted" on a whole titled article.
        misleading_class = f"{self.nonsense()}-" * self.chance(0.4) + self.name(
            SIDEBAR_CLASSES + ADVERT_CLASSES + NOTICE_CLASSES
        )
        extra_class, wrapper_class = self.random.sample(
            [misleading_class * (bool(title) and self.chance(0.3)), ""], 2
        )
        tag = (
            self.pick(["div", "div", "section"])
            if self.marked == "class"
            else self.marked
        )
        class_name = self.name(ARTICLE_CLASSES) * (
            self.marked == "class" or self.chance(0.4)
        )
        article = self.tag(tag, body, class_name, extra_class, self.states())
        return (
            self.tag("div", article + self.comments() * self.chance(0.3), wrapper_class)
            if wrapper_class
            else article
        )

    def built(self, *blocks: str) -> str:
        """Mimic page-builder markup by wrapping each block in a div with a shared boilerplate class."""
        base_class = f"{self.nonsense()}-{self.pick(['widget'] * 6 + SIDEBAR_CLASSES + CONTAINER_CLASSES)}"
        wrappers = (
            self.tag(
                "div",
                block,
                base_class,
                f"{base_class}-{self.pick(ARTICLE_CLASSES + STYLE_CLASSES)}",
            )
            for block in blocks
        )
        return self.tag(
            "div",
            "".join(wrappers),
            f"{base_class}-{self.pick(CONTAINER_CLASSES)}" * self.chance(0.6),
        )

    def passage(self) -> str:
        def render_inline() -> str:
            if self.chance(0.2):
                return self.inline_advert()
            return self.tag(
                self.pick(["a href=/", "a href=/", "span", "em", "ins"]),
                self.own(5),
                self.own_name(),
            )

        def render_text() -> str:
            fragments = [render_inline() for _ in range(self.pick([0, 0, 0, 1, 2]))]
            fragments.append(self.own(self.pick([3, 12, 40, 300, 300])))
            return " ".join(
                self.random.sample(fragments, len(fragments))
            ) + f" {self.own(30)}" * self.chance(0.3)

        def render_children(tag: str) -> str:
            return "".join(
                self.tag(tag, render_text()) for _ in range(self.random.randint(1, 3))
            )

        if self.chance(0.7):
            tag = self.pick(
                ["p"] * 8 + ["h2", "h3", "h4", "blockquote", "pre", "div", "figcaption"]
            )
            return (
                self.tag(tag, render_text(), self.own_name())
                if self.chance(0.93)
                else f"<br>{render_text()}<br>"
            )
        parent_tag, child_tag = self.pick(
            "ul li,ol li,table td,dl dd,section p,div p,div p,blockquote p".split(",")
        ).split()
        return self.tag(
            parent_tag,
            render_children(child_tag)
            + self.some(1, self.passage) * (child_tag == "p"),
            self.own_name(),
        )

    def inset(self) -> str:
        if self.chance(0.3):
            return f"<br>{self.inline_advert()}<br>"
        return self.furniture(
            ADVERT_CLASSES * 3
            + SIDEBAR_CLASSES
            + NOTICE_CLASSES
            + METADATA_CLASSES
            + NAVIGATION_CLASSES
            + FOOTER_CLASSES,
            "aside form nav footer",
        )

    def inline_advert(self) -> str:
        if self.chance(0.15):
            return self.tag(
                self.pick(["button", "label", "select", "textarea"]), self.words(3)
            )
        return self.tag(
            self.pick(["span", "ins", "a href=/"]),
            self.words(self.pick([4, 60])),
            self.name(ADVERT_CLASSES),
        )

    def afterword(self) -> str:
        if self.marked in ("article", "class") and self.chance(self.nameless):
            return self.comments([self.nonsense()])
        return self.comments() if self.chance(0.5) else self.inset()

    def stranger(self) -> str:
        """Render non-article text identifiable only by position: after the article, with no informative class."""
        tag = self.pick(["div", "div", "li", "blockquote"])
        class_name = self.nonsense() * self.chance(0.7)
        entries = "".join(
            self.tag(tag, self.paragraphs(2), class_name)
            for _ in range(self.random.randint(1, 3))
        )
        inner_html = self.pick([entries, entries, self.paragraphs(2)])
        return self.tag(
            self.pick(["div", "section"]),
            inner_html,
            self.name(CONTAINER_CLASSES + POSITION_CLASSES) * self.chance(0.3),
        )

    def comments(self, class_tokens: list[str] = COMMENT_CLASSES) -> str:
        def render_comment() -> str:
            body = (
                self.tag("div", self.words(3)) * self.chance(0.5)
                + self.paragraphs(2)
                + self.some(1, self.link)
            )
            class_name = self.name(COMMENT_CLASSES + ARTICLE_CLASSES) * self.chance(0.5)
            return self.tag(self.pick(["div", "li", "article"]), body, class_name)

        inner_html = (
            self.paragraphs(2)
            if self.chance(0.3)
            else render_comment() + self.some(2, render_comment)
        )
        return self.tag(
            self.pick(["div", "div", "section", "ol", "ul"]),
            inner_html,
            self.name(class_tokens),
        )

    def sidebar(self) -> str:
        return self.outer(
            ["sidebar"] * 4 + SIDEBAR_CLASSES + ADVERT_CLASSES, "aside aside nav"
        )

    def outer(self, class_tokens: list[str], semantic_tags: str) -> str:
        """Render boilerplate outside the article.

        It may lack an identifying tag or class only if it is not prose, or if the article has one.
        """
        if not self.chance(self.nameless):
            return self.furniture(class_tokens, semantic_tags)
        short_html = self.links() if self.chance(0.7) else self.words(6)
        prose_html = self.tag(
            self.pick(["h2", "h3", "h4"]), self.words(3)
        ) * self.chance(0.4) + self.paragraphs(3)
        is_prose = self.marked and self.chance(0.2 if self.marked == "class" else 0.5)
        inner_html = (
            self.pick([prose_html, self.tag("div", prose_html)])
            if is_prose
            else short_html
        )
        return self.tag(
            self.pick(["div", "div", "section"]),
            inner_html,
            self.name(CONTAINER_CLASSES + POSITION_CLASSES) * self.chance(0.4),
        )

    def furniture(self, class_tokens: list[str], semantic_tags: str = "") -> str:
        def render_teaser() -> str:
            inner_html = self.tag(
                self.pick(["h1", "h2", "h3", "h3"]), self.link()
            ) * self.chance(0.6) + self.paragraphs(2)
            return (
                self.tag("article", inner_html)
                if self.chance(0.7)
                else self.tag("div", inner_html, self.name(ARTICLE_CLASSES))
            )

        def render_heading() -> str:
            return self.tag(
                self.pick(["h1", "h2", "h3", "label", "button"]), self.words(5)
            )

        renderers = [
            self.links,
            self.links,
            render_teaser,
            render_heading,
            lambda: self.words(40),
            lambda: self.paragraphs(3),
        ]
        if semantic_tags and self.chance(self.semantic):
            tag = self.pick(semantic_tags.split())
            inner_html = (
                self.some(1, renderers[-2]) + self.tag("label", self.words(4))
                if tag == "form"
                else self.pick(renderers)()
            )
            return self.tag(
                tag,
                inner_html + self.some(1, render_heading),
                self.name(class_tokens) * self.chance(0.3),
            )
        inner_html = self.pick(renderers)() + self.some(1, self.pick(renderers))
        inner_html += self.tag(
            self.pick(["form", "div"]), self.tag("button", self.words(2))
        ) * self.chance(0.15)
        tag = self.pick(
            ["div"] * 4 + (["section", "ul"] if "<" in inner_html else ["p"])
        )
        return self.tag(tag, inner_html, self.name(class_tokens))

    def wrapped(self, inner_html: str) -> str:
        for _ in range(self.pick([0, 0, 0, 1, 1, 2])):
            tag = self.pick(["div"] * 5 + ["section", "form", "form", "form"])
            inner_html = self.tag(
                tag,
                inner_html,
                self.name(CONTAINER_CLASSES + POSITION_CLASSES) * self.chance(0.6),
                self.states(),
            )
        return inner_html

    def links(self) -> str:
        item_tag = self.pick(["li", "li", "div", "", ""])
        separator = self.pick([" ", " | ", "<br>"])
        links = [self.link() for _ in range(self.random.randint(2, 6))]
        return (
            self.tag("ul", "".join(self.tag(item_tag, link) for link in links))
            if item_tag
            else separator.join(links)
        )

    def link(self) -> str:
        return self.tag("a href=/", self.words(self.pick([1, 3, 9])))

    def paragraphs(self, max_count: int) -> str:
        """Render non-article paragraphs, which may use the same classes as the article's."""
        texts = [
            self.words(self.pick([20, 300]))
            for _ in range(self.random.randint(1, max_count))
        ]
        return "".join(self.tag("p", text, self.own_name()) for text in texts)

    def words(self, max_words: int, min_words: int = 1) -> str:
        if max_words < 10 and self.chance(0.3):
            return self.pick(BOILERPLATE_PHRASES)
        return escape(
            " ".join(
                self.pick(self.prose)[-self.random.randint(min_words, max_words) :]
            ).replace(ARTICLE_MARKER, "")
        )

    def own(self, max_words: int, min_words: int = 1) -> str:
        return ARTICLE_MARKER + self.words(max_words, min_words)

    def own_name(self, *class_tokens: str) -> str:
        return (
            f"{self.pick(ARTICLE_CLASSES + [''] * 9)}-{self.pick(class_tokens or STYLE_CLASSES + CONTAINER_CLASSES)}"
            * self.chance(0.3)
        )

    def name(self, class_tokens: list[str]) -> str:
        prefix, suffix = (
            self.pick([*affixes, *[self.nonsense()] * 9])
            for affixes in (
                POSITION_CLASSES + ARTICLE_CLASSES,
                CONTAINER_CLASSES + ARTICLE_CLASSES,
            )
        )
        return "-".join(
            filter(
                None,
                [
                    prefix * self.chance(0.25),
                    self.pick(class_tokens),
                    suffix * self.chance(0.3),
                ],
            )
        )

    def states(self) -> str:
        def render_state_class() -> str:
            return " " + self.pick(STATE_CLASS_TEMPLATES).format(
                self.name(["sidebar", "comments"] * 10 + BOILERPLATE_CLASSES)
            )

        return self.some(2, render_state_class) * self.chance(0.6)

    def nonsense(self) -> str:
        return "".join(self.random.choices("bcdfgkmqxz", k=7))

    def tag(self, start_tag: str, inner_html: str, *class_names: str) -> str:
        classes = (
            " ".join(filter(None, class_names)) or self.chance(0.1) and self.nonsense()
        )
        return f"<{start_tag}{f' class={classes!r}' if classes else ''}>{inner_html}</{start_tag.split()[0]}>"

    def some(self, max_count: int, render_fn) -> str:
        return "".join(render_fn() for _ in range(self.random.randint(0, max_count)))

    def maybe(self, max_count: int, render_fn) -> str:
        return self.some(max_count, render_fn) if self.chance(self.clutter) else ""

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
