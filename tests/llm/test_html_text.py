from pyspark.sql import functions as F

from forecourt.llm.html_text import extract_text, main_text

STORY = "The house on the hill was old, and it is said that the owner had left it in the night."

#: Made-up page with what usually stands around an article, and markup that is never closed.
PAGE = f"""<!DOCTYPE html><title>T</title><script>if (a < b) document.write("<p>no</p>")</script>
<header>The site of the town and of the people who live in it, as it was and is to be</header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>
<p>We use cookies, and you are asked to agree to that or to leave the page as it is.</p>
<article class="post with-comments"><h1>Old  house</h1><p><b>{STORY}<br>Fish &amp; chips&nbsp;&#8212; &lt;b&gt;
<p>Short.</p><div class="ad-box">Buy the best of the best in the shop that is on the left of the road now</div>
<ul><li><a href=1>Related one</a></li></ul><p>Ende
<section id="comments"><p>{STORY} I liked it.</p></section></article>
<aside>{STORY}</aside><form><label>Name</label><input></form><footer>(c)</footer>"""


def test_article_text():
    assert main_text(PAGE) == f"Old house\n{STORY} Fish & chips — <b>\nShort.\nEnde"


def test_page_without_an_article_element():
    page = f"<body><div><a href=1>One</a> <a href=2>Two</a></div><div>Menu now</div><h2>Title</h2><div>{STORY}</div><div>Yes.</div><div>{STORY}</div><div>zzz qqq</div><div><a>x y z</a></div>"
    assert main_text(page) == f"Title\n{STORY}\nYes.\n{STORY}"


def test_odd_pages(spark):
    rows = [(None,), ("",), ("plain",), ("<",), ("<article>",), ("<article><p>" + "word the and of " * 50_000,), ("<p>" * 3000 + "</div>" * 3000,)]
    found = [r[0] for r in spark.createDataFrame(rows, "html string").coalesce(1).select(extract_text(F.col("html"))).collect()]
    assert found[:2] == ["", ""] and found[4] == "" and len(found[5]) == 16 * 50_000 - 1 and found[6] == ""
