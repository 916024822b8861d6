"""Main texts of pages that the tests build from templates of their own."""

import random
from html import escape

from fleetlake.llm.main_text import aligned, folded, main_text, template


def test_articles_without_what_stands_around_them(spark):
    """Invented pages of three hosts: with an article element, with plain containers, and with unclosed tags."""
    rng = random.Random(1)
    words = lambda n: " ".join("".join(rng.choice("abc&<é") for _ in range(5)) for _ in range(n))
    rows, expected = [], {}
    for i in range(90):
        title, *body = [words(rng.choice([3, 20, 60])) for _ in range(rng.randint(2, 6))]
        menu = "".join(f'<li><a href="/{k}">{escape(words(1))}</a>' for k in range(rng.randint(1, 7)))
        around = f"<nav><ul>{menu}</ul></nav><div class='ad'>{escape(words(9))}</div>"
        after = f"<section id=comments><article class=comment><p>{escape(words(30))}</article></section><footer>&copy; {escape(words(8))}</footer>"
        inner = f"<h1>{escape(title)}</h1>" + "".join(f"<p><b>{escape(b[:9])}</b>{escape(b[9:])} \n<br>x</p>" for b in body)
        inner += "<form><p>Sign up</p></form><!-- <p>no</p> --><script>var a = '<p>no</p>';</script>"
        host = i % 3
        if host == 0:
            html = f"<html><head><title>t</title></head><body class='has-sidebar'>{around}<article>{inner}</article>{after}"
        elif host == 1:
            html = f"<body><div id='header'>{words(3)[:1]}</div>{around}<div class='content'><div class='post-{i}'>{inner}</div></div>{after}</body>"
        else:
            html = f"<body>{around.replace('</nav>', '')}<main><article>{inner}</article></main>{after}<p cla"
        rows.append((i, f"http://h{host}.example.com/{i}", html, "z"))
        expected[i] = "\n".join([title, *(f"{b} x" for b in body)])
    rows += [(100, None, None, ""), (101, "x", "", ""), (102, "http://h0.example.com/", "plain &amp; simple", ""), (103, "u", "<nav>a</nav>", "")]
    expected |= {100: "", 101: "", 102: "plain & simple", 103: ""}
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in main_text(pages).collect()}
    for i, text in expected.items():
        assert found[i].text == text, i
        assert found[i].n_chars == len(text)
    assert main_text(pages.limit(0)).count() == 0


def test_alignment_makes_optional_and_repeated_groups():
    assert folded(["a", "b", "c", "b", "c", "d", "d"]) == ["a", "(b c)+", "(d)+"]
    assert aligned(["a", "(b)+", "c"], ["a", "b", "x", "c"]) == ["a", "(b)+", "x?", "c"]
    assert aligned(["a=1", "b=1", "c#"], ["a=1", "b#", "c#"]) == ["a=1", "b#", "c#"]
    assert template(["a=1", "b=2?", "(c=3 d=4?)+", "(e=5 f#)+?"]) == ["a=1", "c=3"]


def test_varying_text_stays_wherever_it_stands(spark):
    """Invented pages with teasers beside the text in main, and with a paragraph outside of the largest container."""
    rows = [(i, "http://a.example.com/", f"<main><p>Acme Daily</p><p>{f'long story {i} ' * 20}</p></main><article class=card>teaser {i}</article>")
            for i in range(8)]
    rows += [(i, "http://b.example.com/", f"<body><p>intro {i}</p><div class=text><p>Acme Daily</p><p>{f'long story {i} ' * 20}</p></div></body>")
             for i in range(8, 16)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(16):
        story = f"long story {i} " * 20
        assert found[i] == (f"{story.strip()}\nteaser {i}" if i < 8 else f"intro {i}\n{story.strip()}")
