"""Synthetic training pages, built from labelled components so that their main text is known.

Training only on pages with explicit article markup does not generalize to pages without it. These pages
cover the other cases: semantic tags, descriptive or meaningless class names, misleading wrappers,
boilerplate inside the article, and comments longer than the article. The words are random because no
feature depends on them.
"""

from random import Random

from clickledger.llm.html.features import BOILERPLATE_HINTS, CONTENT_HINTS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "article": "article",
    "content": "main",
}


def composed_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.main_blocks)


class _PageGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.main_blocks: list[str] = []
        self.tagged, self.named = self.choice(
            [(1, 1), (1, 0.9), (0.8, 0.3), (0, 1), (0, 0.7), (0, 0)]
        )

    def page(self) -> str:
        if self.random() < 0.06:
            return self.article_text(self.choice([1, 1, 2, 5]))
        columns = self.table_layout() if self.random() < 0.1 else self.box_layout()
        top = self.some(self.header, self.menu, chance=0.7) + self.some(
            self.notice, self.advert
        )
        bottom = self.some(self.form, self.notice, chance=0.2) + self.some(
            self.footer, chance=0.9
        )
        return self.wrapped(top + self.wrapped(columns) + bottom)

    def box_layout(self) -> str:
        before = self.some(self.menu, self.blurb, chance=0.15)
        article = self.article() if self.random() < 0.95 else ""
        after = self.some(
            self.advert, self.sidebar, self.comments, self.blurb, chance=0.3
        )
        return "".join(
            self.sample(
                [
                    self.wrapped(before + article + after),
                    self.some(self.sidebar, self.blurb),
                ],
                2,
            )
        )

    def table_layout(self) -> str:
        parts = self.menu, self.sidebar, self.link, lambda: self.prose(3, 30)
        top, left, right, bottom = (self.choice(parts)() for _ in range(4))
        rows = [
            [top],
            [left, self.article(is_boxed=self.random() < 0.4), right],
            [bottom],
        ]
        return (
            "<table>"
            + "".join("<tr><td>" + "<td>".join(cells) for cells in rows)
            + "</table>"
        )

    def article(self, is_boxed: bool = True) -> str:
        (tag,) = self.choices(["h1", "h2", ""], [8, 1, 1])
        headline = tag and f"<{tag}>{self.main(self.words(2, 12))}</{tag}>"
        if self.random() < 0.15:
            headline = self.box(
                "header",
                headline
                + self.some(lambda: f"<p>{self.words(2, 5)} {self.link()}</p>"),
            )
        class_name = self.choice(["", "part", "text"])
        renderers = [
            self.article_text,
            lambda size: f"<section><h2>{self.main(self.words(1, 6))}</h2>{self.article_text(size)}</section>",
            lambda size: f'<div class="{class_name}">{self.article_text(size)}</div>',
        ]
        (render,) = self.choices(renderers, [6, 1, 2])
        parts = [
            render(size)
            for size in self.choices([1, 2, 3, 5, 9, 20], k=self.choice([1, 1, 2, 3]))
        ]
        text = "".join(
            part + self.some(self.advert, self.form, self.menu, self.aside, chance=0.12)
            for part in parts
        )
        text = self.box("content", text, tag="div") if self.random() < 0.35 else text
        text += self.some(self.footer, self.comments, chance=0.12)
        layouts = [
            self.box("article", headline + text),
            self.box("content", headline + self.box("article", text)),
            headline + self.box("article", text, is_named=True),
        ]
        return self.choices(layouts, [17, 2, 1])[0] if is_boxed else headline + text

    def article_text(self, num_blocks: int) -> str:
        template = self.choices(["<p>{}</p>", "<div>{}</div>", "{}<br>"], [10, 1, 1])[0]
        renderers = [
            lambda: f"<h2>{self.main(self.words(1, 8))}</h2>",
            lambda: f"<blockquote><p>{self.passage()}</p></blockquote>",
            lambda: f"<pre>{self.main(self.words(2, 40))}</pre>",
            lambda: f"<figure><img><figcaption>{self.main(self.words(2, 14))}</figcaption></figure>",
            lambda: f"<ul>{self.repeat(lambda: f'<li>{self.main(self.prose(1, 16))}</li>')}</ul>",
            lambda: f"<table>{self.repeat(self.table_row)}</table>",
        ]
        is_rich_block = (index and self.random() < 0.2 for index in range(num_blocks))
        return "".join(
            self.choice(renderers)() if flag else template.format(self.passage())
            for flag in is_rich_block
        )

    def table_row(self) -> str:
        return "<tr>" + self.repeat(
            lambda: f"<td>{self.main(self.words(1, 4))}", most=3
        )

    def passage(self) -> str:
        words = self.main(self.prose(1, self.choice([4, 30, 60, 60, 150, 400]))).split()
        if len(words) > 5 and self.random() < 0.3:
            start = self.randrange(len(words) - 3)
            words[start : start + 3] = [
                f'<a href="#">{" ".join(words[start : start + 3])}</a>'
            ]
        return " ".join(words)

    def header(self) -> str:
        template = self.choice(["<div>{}</div>", "<div>{}</div>", "<h1>{}</h1>", "{}"])
        title = template.format(self.choice([self.link(), self.words(1, 3)]))
        return self.box(
            "header",
            title
            + self.some(lambda: f"<p>{self.prose(3, 14)}</p>", self.menu, self.form),
        )

    def menu(self) -> str:
        list_html = f"<ul>{self.repeat(lambda: f'<li>{self.link()}</li>')}</ul>"
        return self.box(
            "menu", self.choice([list_html, self.repeat(lambda: f"{self.link()} | ")])
        )

    def footer(self) -> str:
        return self.box(
            "footer", self.some(self.menu) + self.line(3, 30) + self.some(self.link)
        )

    def notice(self) -> str:
        return self.box(
            "notice",
            self.line(8, 50)
            + self.some(self.link, lambda: "<button>OK</button>", chance=0.6),
        )

    def advert(self) -> str:
        if self.random() < self.named:
            return self.box(
                "advert", self.line(1, 40) + self.some(self.link), is_named=True
            )
        return self.box(
            "advert", self.some(lambda: self.words(1, 2)) + self.link(4, 16)
        )

    def form(self) -> str:
        return self.box(
            "form",
            self.some(self.title, lambda: self.line(4, 25))
            + f"<label>{self.words(1, 3)}<input>",
        )

    def aside(self) -> str:
        return self.box(
            "sidebar",
            self.title() + f"<ul>{self.repeat(lambda: f'<li>{self.link(3, 10)}')}</ul>",
        )

    def sidebar(self) -> str:
        tag = self.choice(["div", "li", "article" if self.tagged else "div"])
        teasers = self.repeat(
            lambda: f"<{tag}><h3>{self.link(3, 9)}</h3>{self.line(8, 35)}</{tag}>",
            most=3,
        )
        about = self.title() + self.line(10, 70)
        return self.box(
            "sidebar",
            "".join(self.sample([teasers, about, self.aside()], self.randint(1, 2))),
        )

    def blurb(self) -> str:
        """Generate boilerplate that differs from article text only in its position and its tag or class name."""
        paragraphs = self.repeat(
            lambda: f"<p>{self.prose(8, 60)}</p>", most=self.choice([1, 4])
        )
        return self.box(self.choice(["sidebar", "notice", "comments"]), paragraphs)

    def comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article" if self.tagged else "div"])
        class_name = self.name("comments", self.random() < self.named)
        max_words = self.choice([20, 60, 150])
        author_template = self.choice(
            [
                "<div>{}</div>",
                '<a href="#">{}</a>',
                "<b>{}</b>",
                "<h4>{}</h4>",
                "<p>{}</p>",
                "",
            ]
        )
        reply_link = self.some(self.link)

        def render_comment() -> str:
            body = f"{author_template.format(self.words(1, 5))}<p>{self.prose(3, max_words)}</p>"
            return f'<{tag} class="{class_name}">{body}{reply_link}</{tag}>'

        return self.box(
            "comments",
            self.some(self.title, chance=0.7)
            + self.repeat(render_comment)
            + self.some(self.form),
        )

    def wrapped(self, html: str) -> str:
        for _ in range(self.choice([0, 0, 1, 1, 2])):
            misleading_role = self.choice(
                ["sidebar", "comments", "form", "advert", "header"]
            )
            html = self.box(
                self.choices(["content", "", misleading_role], [4, 5, "<h1>" in html])[
                    0
                ],
                html,
            )
        return html

    def box(
        self, role: str, html: str, tag: str | None = None, is_named: bool = False
    ) -> str:
        tag = tag or (
            _SEMANTIC_TAGS.get(role, "div") if self.random() < self.tagged else "div"
        )
        is_named |= self.random() < self.named * (1 if tag == "div" else 0.4)
        return f'<{tag} class="{self.name(role, is_named)}">{html}</{tag}>'

    def name(self, role: str, is_named: bool) -> str:
        if role and is_named:
            return self.choice((BOILERPLATE_HINTS | CONTENT_HINTS)[role].split())
        return self.choice(["", "x" + self.words(1, 1)])

    def main(self, text: str) -> str:
        self.main_blocks.append(text)
        return text

    def title(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def line(self, fewest: int, most: int) -> str:
        return self.choice(["<p>{}</p>", "{} "]).format(self.prose(fewest, most))

    def link(self, fewest: int = 1, most: int = 3) -> str:
        return f'<a href="#">{self.words(fewest, most)}</a>'

    def prose(self, fewest: int, most: int) -> str:
        return self.words(fewest, most) + ("." if self.random() < 0.85 else "")

    def words(self, fewest: int, most: int) -> str:
        lengths = (self.randint(3, 8) for _ in range(self.randint(fewest, most)))
        return " ".join(
            "".join(self.choices("abcdefghijklmnopqrstuvwxyz", k=length))
            for length in lengths
        )

    def some(self, *parts, chance: float = 0.4) -> str:
        return "".join(part() for part in parts if self.random() < chance)

    def repeat(self, part, most: int = 6) -> str:
        return "".join(part() for _ in range(self.randint(1, most)))
