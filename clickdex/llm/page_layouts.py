"""Generate labelled training pages by placing words from a crawl in random HTML layouts.

A classifier trained only on descriptive markup does not generalize to pages without it. Each page component here gets
a semantic tag, a descriptive class, an opaque class or no markup hint at all. Article and boilerplate text are sampled
from the same words, so the model has to learn from structure and context.
"""

from __future__ import annotations

import html
import random
import string
from collections.abc import Callable, Sequence

from clickdex.llm.html_blocks import CUES

_SEMANTIC_TAGS = {
    "article": ("article", "article", "main"),
    "menu": ("nav",),
    "header": ("header",),
    "footer": ("footer",),
    "sidebar": ("aside",),
    "form": ("form",),
}

# Common English boilerplate phrases for each page component.
_PHRASES = {
    "advert": ("Advertisement", "Sponsored", "Buy now and save 20%"),
    "comment": ("Comments", "12 comments", "Leave a reply", "Reader comments"),
    "extra": ("Share this article", "Posted on 3 March 2021", "Tags:"),
    "footer": (
        "All rights reserved.",
        "Privacy policy | Terms of use",
        "Copyright 2020",
    ),
    "form": ("Subscribe to our newsletter", "Your email address", "Search", "Sign in"),
    "notice": (
        "We use cookies to improve your experience.",
        "By using this site you accept our privacy policy.",
    ),
    "sidebar": ("Related articles", "Most read", "About us", "Read more"),
}

_OTHER_PARAGRAPHS = (
    "<p>{}",
    "<p><span>{}</span></p>",
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br><br>",
)

# Class names for article wrappers. Some of them resemble boilerplate classes.
_WRAPPERS = (
    "page",
    "container",
    "wrapper",
    "row",
    "content",
    "main",
    "has-sidebar",
    "nav-open",
    "with-ads",
)


class SyntheticPage:
    """A randomly generated page, with its ``html`` and ground-truth article ``text``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._chance = random.Random(seed)
        self._article = []
        self._marking = self._pick(
            "tags", "tags", "classes", "classes", "codes", "nothing", "mixed", "mixed"
        )
        self.html = self._page()
        self.text = "\n".join(map(html.unescape, self._article))

    def _page(self) -> str:
        top = self._some(
            (0.6, self._masthead),
            (0.7, self._menu),
            (0.3, self._notice),
            (0.35, self._advert),
        )
        after_article = self._some(
            (0.2, self._extra),
            (0.25, self._sidebar),
            (0.2, self._advert),
            (0.15, self._form),
        )
        main_column = (
            self._some((0.15, self._menu), (0.1, self._advert), (0.05, self._notice))
            + self._story()
            + after_article
        )
        main_column += self._some((0.5, self._comments))
        columns = [
            self._some((0.25, self._sidebar)),
            self._wrapped(main_column),
            self._some((0.45, self._sidebar)),
        ]
        bottom = self._some(
            (0.15, self._advert), (0.15, self._form), (0.15, self._menu)
        )
        bottom += self._some((0.85, self._footer)) + self._some((0.2, self._notice))
        if self._maybe(0.12):
            rows = (
                f"<tr>{''.join(f'<td>{cell}</td>' for cell in row)}</tr>"
                for row in ([top], columns, [bottom])
            )
            return f"<table>{''.join(rows)}</table>"
        if self._maybe(0.05):
            self._article.clear()
            return self._note() if self._maybe(0.3) else self._story()
        page = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        return f"<form>{page}</form>" if self._maybe(0.03) else page

    def _note(self) -> str:
        """Generate a minimal page containing only a few paragraphs."""
        return self._several(
            1, 3, lambda: self._line(self._inline(self._prose(100)), "p", "p", "div")
        )

    def _story(self) -> str:
        heading_tag = self._pick(*["h1"] * 8, "h2", "h2", "div", None)
        permalink = 'a href="/"' if heading_tag != "div" and self._maybe(0.12) else None
        headline = (
            self._line(
                self._line(self._keep(self._text(2, 14)), permalink), heading_tag
            )
            if heading_tag
            else ""
        )
        headline += self._some((0.15, lambda: self._extra(marked=True)))
        if self._maybe(0.2):
            headline = self._line(headline, "header", 'div class="entry-header"', "div")

        template = self._pick(
            *["<p>{}</p>"] * 8, *_OTHER_PARAGRAPHS, f"<div{self._code()}>{{}}</div>"
        )
        insert_prob = self._pick(0, 0, 0.1, 0.25)
        feature_prob = self._pick(0, 0.15, 0.4)

        def render_passage() -> str:
            render_insert = self._pick(
                self._advert,
                self._advert,
                self._sidebar,
                self._form,
                self._notice,
                self._extra,
            )
            paragraph = template.format(
                self._inline(self._prose(self._pick(100, 200, 400)))
            )
            boilerplate_options = (insert_prob, lambda: render_insert(marked=True)), (
                insert_prob / 3,
                lambda: self._links(8),
            )
            return paragraph + self._some(
                (feature_prob, self._feature), *boilerplate_options
            )

        def render_section() -> str:
            title = f"<h2>{self._keep(self._text(1, 8))}</h2>" if has_titles else ""
            advert = self._some((insert_prob, lambda: self._advert(marked=True)))
            return self._line(title + self._several(1, 4, render_passage), tag) + advert

        if self._maybe(0.2):
            tag = self._pick("section", "div")
            has_titles = self._maybe(0.6)
            body = self._some((0.5, render_passage)) + self._several(
                2, 4, render_section
            )
        else:
            body = self._several(1, 20, render_passage)
        body = self._part("article", body, tags=False) if self._maybe(0.35) else body
        article_footer = self._some(
            (0.12, lambda: self._extra(marked=True)),
            (0.08, lambda: self._comments(marked=True)),
        )
        article = headline + body + article_footer
        return f"{article}</p>" if self._maybe(0.12) else self._part("article", article)

    def _feature(self) -> str:
        def render_items(tag: str, max_words: int) -> str:
            return self._several(
                2, 6, lambda: f"<{tag}>{self._inline(self._text(1, max_words))}</{tag}>"
            )

        renderers = {
            "<h2>{}</h2>": lambda: self._keep(self._text(1, 9)),
            "<h3>{}</h3>": lambda: self._keep(self._text(1, 9)),
            "<ul>{}</ul>": lambda: render_items("li", 25),
            "<ol>{}</ol>": lambda: render_items("li", 25),
            "<dl>{}</dl>": lambda: render_items(self._pick("dd", "dt"), 12),
            "<table>{}</table>": lambda: self._several(
                1, 3, lambda: f"<tr>{render_items(self._pick('td', 'th'), 5)}</tr>"
            ),
            "<blockquote>{}</blockquote>": lambda: self._inline(self._prose(60)),
            "<blockquote><p>{}</p></blockquote>": lambda: self._inline(self._prose(60)),
            "<pre><code>{}</code></pre>": lambda: self._keep(self._text(2, 40)),
            "<figure><img><figcaption>{}</figcaption></figure>": lambda: self._keep(
                self._prose(20)
            ),
        }
        template = self._pick(*renderers)
        return template.format(renderers[template]())

    def _inline(self, text: str) -> str:
        """Record ``text`` as article content and return it, randomly adding a link or inline formatting."""
        words = self._keep(text).split(" ")
        if self._maybe(0.4):
            tag = self._pick('a href="/"', "b", "em", "strong", "span")
            wrap_all = self._maybe(0.4) and not tag.startswith("a ")
            start = 0 if wrap_all else self._chance.randrange(len(words))
            end = len(words) if wrap_all else start + self._count(1, 5)
            words[start:end] = [self._line(" ".join(words[start:end]), tag)]
        return " ".join(words)

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _masthead(self) -> str:
        site_name = self._line(
            self._pick(self._link(3), self._text(1, 4)), "h1", "div", "div", "p", "span"
        )
        extras = self._some(
            (0.5, lambda: self._remark(14)), (0.5, self._menu), (0.1, self._form)
        )
        return self._part("header", site_name + extras)

    def _notice(self, marked: bool = False) -> str:
        action = self._pick("", "<button>OK</button>", f" {self._link(3)}")
        return self._part(
            "notice",
            self._line(self._phrase("notice", 50), "p", "span", None) + action,
            marked,
        )

    def _advert(self, marked: bool = False) -> str:
        label = self._some(
            (
                0.3,
                lambda: self._line(
                    self._phrase("advert", 3), "span", "small", "div", "h4"
                ),
            )
        )
        ad_text = self._pick(
            self._prose(40),
            self._prose(40),
            self._link(12),
            f"{self._prose(30)} {self._link(3)}",
        )
        return self._part("advert", f"{label} {self._line(ad_text, 'p', None)}", marked)

    def _extra(self, marked: bool = False) -> str:
        links = self._pick("", self._links(2)) if marked else self._links(2)
        return self._part("extra", f"{self._phrase('extra', 6)} {links}", marked)

    def _form(self, marked: bool = False) -> str:
        fields = self._several(
            1,
            3,
            lambda: self._line(
                f"<label>{self._phrase('form', 4)}</label><input>", "p", None
            ),
        )
        intro = self._some(
            (0.4, lambda: self._title("form")), (0.5, lambda: self._remark(30))
        )
        return self._part("form", f"{intro}{fields}<button>Go</button>", marked)

    def _sidebar(self, marked: bool = False) -> str:
        def render_teaser() -> str:
            return f"<{tag}>{self._line(self._link(9), 'h3', 'h4', 'div')}{self._remark(40)}</{tag}>"

        def render_widget() -> str:
            paragraphs = self._several(1, 2, lambda: self._remark(70))
            content = self._pick(
                self._links(9), paragraphs, self._several(2, 4, render_teaser)
            )
            return self._line(
                self._some((0.7, lambda: self._title("sidebar"))) + content,
                "div",
                "section",
                None,
            )

        tag = self._pick("div", "li", "article")
        return self._part(
            "sidebar", self._several(1, 1 if marked else 3, render_widget), marked
        )

    def _comments(self, marked: bool = False) -> str:
        tag = self._pick("div", "div", "li", "article")
        byline_tag = self._pick("div", "b", "span", "h4", "p", "footer")
        has_class, has_author, has_date, has_reply = map(
            self._maybe, (0.7, 0.85, 0.4, 0.4)
        )
        class_attr = (
            ' class="comment"'
            if has_class and self._marking in ("tags", "classes")
            else self._pick("", self._code())
        )
        body_tag = self._pick("p", "p", "div")

        def render_comment() -> str:
            author = (
                self._pick(self._text(1, 3), self._link(2))
                + f" {self._count(1, 28)} May 2022" * has_date
            )
            body = self._several(1, 2, lambda: self._line(self._prose(100), body_tag))
            return f"<{tag}{class_attr}>{self._line(author, byline_tag) * has_author}{body}{self._link(1) * has_reply}</{tag}>"

        thread = self._line(
            self._several(1, 9, render_comment),
            "ol" if tag == "li" else self._pick("div", None),
        )
        title = self._some((0.75, lambda: self._title("comment")))
        return self._part(
            "comment", title + thread + self._some((0.3, self._form)), marked
        )

    def _footer(self) -> str:
        legal_notice = self._pick("", "&copy; ", "&copy; 2023 ") + self._phrase(
            "footer", 40
        )
        extras = self._some(
            (0.5, lambda: self._links(3)), (0.3, lambda: self._remark(60))
        )
        return self._part(
            "footer",
            extras + self._line(legal_notice, "p", "div", "small", "address", None),
        )

    def _part(
        self, component: str, content: str, marked: bool = False, tags: bool = True
    ) -> str:
        """Wrap ``content`` using the page's markup style. ``marked`` forces a semantic tag or descriptive attribute."""
        markup_style = (
            self._pick("tags", "classes", "codes", "nothing")
            if self._marking == "mixed"
            else self._marking
        )
        if marked and markup_style not in ("tags", "classes"):
            markup_style = self._pick("tags", "classes")
        if markup_style == "tags" and tags and component in _SEMANTIC_TAGS:
            return self._line(content, *_SEMANTIC_TAGS[component])
        tag = self._pick(
            *["div"] * 5,
            "section",
            "p" if "<" not in content and component != "article" else "div",
        )
        if markup_style in ("codes", "nothing"):
            return f"<{tag}{self._code() * (markup_style == 'codes')}>{content}</{tag}>"
        template = self._pick(
            *["{}"] * 4, "site-{}", "{}-box", "main-{}", "post-{}", "{}-content"
        )
        return f'<{tag} {self._pick("class", "id")}="{template.format(self._pick(*CUES[component].split()))}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        class_attr = (
            self._code()
            if self._marking in ("codes", "nothing")
            else f' class="{self._pick(*_WRAPPERS)}"'
        )
        tag = "main" if self._marking == "tags" and self._maybe(0.4) else "div"
        return f"<{tag}{class_attr}>{content}</{tag}>" if self._maybe(0.4) else content

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._count(2, 9))]
        if self._maybe(0.6):
            return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return f"<div>{self._pick(' ', ' | ', ' &raquo; ', '<br>', '</div><div>').join(links)}</div>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _title(self, component: str) -> str:
        return self._line(
            self._phrase(component, 4).rstrip("."), "h2", "h3", "h3", "h4", "div"
        )

    def _remark(self, max_words: int) -> str:
        return self._line(self._prose(max_words), "p", "p", "div")

    def _line(self, content: str, *tags: str | None) -> str:
        return (
            f"<{tag}>{content}</{tag.split()[0]}>"
            if (tag := self._pick(*tags))
            else content
        )

    def _phrase(self, component: str, max_words: int) -> str:
        return (
            self._pick(*_PHRASES[component])
            if self._maybe(0.3)
            else self._prose(max_words)
        )

    def _prose(self, max_words: int) -> str:
        return self._text(
            1 if self._maybe(0.25) else max(max_words // 8, 1), max_words
        ) + "." * self._maybe(0.8)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._chance.randrange(len(self._words))
        indices = range(start, start + self._count(min_words, max_words))
        return html.escape(" ".join(self._words[i % len(self._words)] for i in indices))

    def _keep(self, text: str) -> str:
        self._article.append(text)
        return text

    def _code(self) -> str:
        return f' class="{self._pick(*string.ascii_lowercase)}{self._chance.randrange(100)}"'

    def _some(self, *options: tuple[float, Callable[[], str]]) -> str:
        """Render each option with its given probability and concatenate the results in random order."""
        fragments = [
            render() for probability, render in options if self._maybe(probability)
        ]
        return "".join(self._chance.sample(fragments, len(fragments)))

    def _several(
        self, min_count: int, max_count: int, render: Callable[[], str]
    ) -> str:
        return "".join(render() for _ in range(self._count(min_count, max_count)))

    def _count(self, min_count: int, max_count: int) -> int:
        """Sample a log-uniform integer between ``min_count`` and ``max_count``, inclusive."""
        return int(min_count * ((max_count + 1) / min_count) ** self._chance.random())

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _pick(self, *options):
        return self._chance.choice(options)
