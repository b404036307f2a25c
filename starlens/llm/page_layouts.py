"""Synthetic labelled pages for bootstrapping a model: filler text in random layouts.

Layouts use semantic HTML, `div`s with class names, or bare `div`s, so that a model also learns to
identify main content from its text when the markup carries no signal.
"""

from random import Random

from starlens.llm.page_blocks import LABEL_ATTRIBUTE, REGION_KEYWORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "form": "form",
    "footer": "footer",
    "header": "header",
    "content": "article",
}
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()


class SyntheticPage:
    """Generates a random labelled page, deterministic for a given seed."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = self._random.choice(["semantic", "named", "bare"])

    def page(self) -> str:
        before = self._furniture(
            0.45, "notice", "header", "menu", "advert", "form", "sidebar"
        )
        after = self._furniture(0.45, "comments", "sidebar", "advert", "form", "notice")
        body = self._article() if self._chance(0.95) else ""
        if self._style != "bare" and self._chance(0.3):
            body, after = f"<main>{body}{after}</main>", ""
        if self._style == "semantic" and self._chance(0.3):
            boilerplate = self._unnamed()
            body = self._random.choice([boilerplate + body, body + boilerplate])
        body = before + body + after + self._furniture(0.7, "footer")
        if self._chance(0.06):
            text = self._random.choice([self._prose(), self._text(1, 5)])
            return f'<body {LABEL_ATTRIBUTE}="1">{self._random.choice(["", "<p>", "<div>"])}{text}'
        if self._style == "bare" and self._chance(0.1):
            return self._flat_page()
        if self._chance(0.05):
            body = f"<{self._random.choice(['form', 'header', 'table><tr><td'])}>{body}"
        return f'<html><body {LABEL_ATTRIBUTE}="0">{body}</body></html>'

    def _flat_page(self) -> str:
        """Generate a page whose article paragraphs and footer are direct children of the body."""
        text = "".join(
            f"<p>{self._prose()}</p>" for _ in range(self._random.randint(1, 6))
        )
        menu = self._furniture(0.6, "menu")
        footer = self._region("footer", f"© {self._text(1, 8)}", main=False)
        return f'<body {LABEL_ATTRIBUTE}="1">{menu}<h1>{self._text(1, 12)}</h1>{text}{footer}'

    def _unnamed(self) -> str:
        """Generate boilerplate identifiable only by its position next to a marked-up article."""
        container_tag = self._random.choice(["div", "section"])
        heading_tag = self._random.choice(["h2", "h3"])
        title = (
            f"<{heading_tag}>{self._text(1, 4)}</{heading_tag}>"
            if self._chance(0.5)
            else ""
        )
        line = self._text(1, 12)
        prose = f"<p>{self._prose()}</p>"
        inner_html = self._random.choice(
            [line, line + self._link(), prose, f"<div>{line}{prose}</div>"]
        )
        return f"<{container_tag}>{title}{inner_html}</{container_tag}>"

    def _article(self) -> str:
        title = f"<h1>{self._text(1, 12)}</h1>" if self._chance(0.85) else ""
        has_header = self._style != "bare" and self._chance(0.3)
        parts = [f"<header>{title}</header>" if has_header else title]
        paragraph_tag = self._random.choice(["p", "p", "p", "div"])
        for _ in range(self._random.choice([1, 1, 2, 3, 5, 8, 12])):
            parts.append(f"<{paragraph_tag}>{self._prose()}</{paragraph_tag}>")
            if self._chance(0.2):
                parts.append(self._insert())
            if self._style != "bare":
                parts.append(
                    self._furniture(0.04, "advert", "sidebar", "form", "notice", "menu")
                )
        if self._style != "bare":
            parts.append(self._furniture(0.2, "footer", "comments"))
        return self._region("content", "".join(parts), main=True)

    def _insert(self) -> str:
        items = [self._text(1, 12) for _ in range(self._random.randint(2, 4))]
        return self._random.choice(
            [
                f"<h2>{items[0]}</h2>",
                f"<section><h3>{items[0]}</h3><p>{self._prose()}</p></section>",
                f"<blockquote><p>{self._prose()}</p></blockquote>",
                f"<pre>{items[0]}</pre>",
                f"<figure><img><figcaption>{items[0]}</figcaption></figure>",
                f"<ul><li>{'<li>'.join(items)}</ul>",
                f"<ol><li>{'<li>'.join(items)}</ol>",
                f"<table><tr><td>{'<td>'.join(items)}</table>",
            ]
        )

    def _furniture(self, probability: float, *regions: str) -> str:
        selected = [name for name in regions if self._chance(probability)]
        return "".join(
            self._region(name, self._filling(name), main=False) for name in selected
        )

    def _filling(self, region: str) -> str:
        links = [self._link() for _ in range(self._random.randint(2, 6))]
        menu = self._random.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )
        line = self._text(2, 12)
        heading = f"<h3>{self._text(1, 4)}</h3>"
        prose = f"<p>{self._prose()}</p>" if self._style != "bare" else line
        tag = "article" if self._style == "semantic" else "div"
        replies = "".join(
            f"<{tag}>{link}<p>{self._prose()}</p></{tag}>" for link in links[:3]
        )
        teaser = self._region("content", heading + prose, main=False)
        teaser = teaser if self._style != "bare" else line
        return self._random.choice(
            {
                "menu": [menu],
                "header": [
                    line + menu,
                    f"<h1>{line}</h1>" if self._style != "bare" else line,
                    prose,
                ],
                "comments": [heading + replies, replies, prose],
                "sidebar": [heading + menu, heading + prose, prose, teaser],
                "form": [
                    f"<label>{line}</label><input><button>{self._text(1, 2)}</button>",
                    prose,
                ],
                "footer": [f"© {line}", menu + f"<p>© {line}</p>", prose, teaser],
            }.get(region, [line, f"{line}.", line + links[0], prose, teaser])
        )

    def _region(self, region: str, inner_html: str, main: bool) -> str:
        tag = self._random.choice(["div", "div", "section"])
        class_name = self._random.choice(REGION_KEYWORDS[region].split())
        if self._style == "semantic" and region in _SEMANTIC_TAGS:
            tag, class_name = _SEMANTIC_TAGS[region], ""
        elif self._style == "bare" or main and self._chance(0.3):
            class_name = ""
        return f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{int(main)}">{inner_html}</{tag}>'

    def _prose(self) -> str:
        link = self._link() if self._chance(0.15) else ""
        words = self._text(*self._random.choice([(1, 8), (8, 30), (20, 60), (40, 120)]))
        return f"{link} {words}{'.' if self._chance(0.85) else ''}"

    def _link(self) -> str:
        return f'<a href="/">{self._text(1, 4)}</a>'

    def _text(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(self._random.choices(_FILLER_WORDS, k=count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
