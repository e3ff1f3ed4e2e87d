"""Main text of made-up pages."""

from ledgerline.llm.html_wrappers import _one, expression, extract, main_text, parse

FRAME = (
    '<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><b>";</script></head><body class="page">'
    '<nav><ul><li><a href="/a">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div><!-- <p>no</p> -->{}'
    '<div id="comments"><p>First!</p></div><form><p>Join</p><select><option>x</select></form><footer>&copy; us</footer></body></html>'
)
ARTICLE = '<article><header><p>Home &gt; News</p></header><h1>Title {0}</h1><p>One  <b>bold</b>\n&amp; &lt;tag&gt; {0}<p>Two<br>lines<aside>Ad</aside><ul><li>a<li>b&nbsp;c</ul></article>'
PLAIN = '<div class="wrap"><div class="text"><h2>Head {0}</h2><p>Body {0} and more words</p><div>Same on all pages</div><p>End {0}</p></div></div>'


def test_articles(spark):
    rows = [(i, f"http://a.example/{i}", FRAME.format(ARTICLE.format(i)), "x") for i in range(5)]
    rows += [(10 + i, f"https://b.example:80/{i}", FRAME.format(PLAIN.format(i)), "y") for i in range(5)]
    rows += [(20, "http://one.example", FRAME.format(PLAIN.format(7)), "z"), (21, None, None, None), (None, "", "", ""), (20, "http://a.example/", "just text", "")]
    rows += [(22, "http://a.example/cut", FRAME.format(ARTICLE.format(9)).split("lines")[0] + "<p unfinis", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {(r.page_id, r.url): r.text for r in main_text(pages).collect()}
    assert len(found) == len(rows)
    for i in range(5):
        assert found[i, f"http://a.example/{i}"] == f"Title {i}\nOne bold & <tag> {i}\nTwo lines\na\nb c"
        assert found[10 + i, f"https://b.example:80/{i}"] == f"Head {i}\nBody {i} and more words\nEnd {i}"
    assert found[20, "http://one.example"] == "Head 7\nBody 7 and more words\nSame on all pages\nEnd 7"
    assert found[21, None] == found[None, ""] == ""
    assert found[20, "http://a.example/"] == "just text"
    assert found[22, "http://a.example/cut"] == "Title 9\nOne bold & <tag> 9\nTwo"
    assert main_text(pages.limit(0)).collect() == []


def test_very_long_and_deep_pages(spark):
    long = "<article><p>" + "word " * 300_000 + "</article>"
    deep = "<article>" + "<div>" * 200 + "inside" + "</div>" * 200 + "</article>"
    pages = spark.createDataFrame([(1, "http://l.example", long), (2, "http://d.example", deep)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found == {1: ("word " * 300_000).strip(), 2: "inside"}


def read_all(pages):
    """The texts of one host's pages."""
    wrapper = expression(parse(pages[0]))
    for page in pages[1:]:
        wrapper = _one(wrapper, expression(parse(page)))
    return [extract(page, wrapper) for page in pages]


def test_code_with_a_less_than_sign_ends_at_its_closing_tag():
    head = "<head><script>for(i=0;i<n;i++){f(i)}</script><STYLE>a<b</STYLE ><title>1 <2 and \"</title></head>"
    inside = "<svg><script>if(a<b)c()</script></svg><textarea><p></textarea>"
    pages = [f"<html>{head}<body><article>{inside}<p>Text {i}</p></article><script>i<n</script></body></html>" for i in range(3)]
    assert read_all(pages) == ["Text 0", "Text 1", "Text 2"]


def test_articles_keep_what_each_of_them_says():
    pages = [f"<body><article><h1>Title {i}</h1><p>Text {i}</p><h2>Summary</h2><div>End {i}</div></article></body>" for i in range(5)]
    assert read_all(pages) == [f"Title {i}\nText {i}\nSummary\nEnd {i}" for i in range(5)]


def test_headings_that_recur_within_a_page_or_on_few_pages_are_no_template():
    section = "<section><h3>Example</h3><p>Case {}</p></section>"
    page = "<body><div>" + "".join(map(section.format, range(3))) + "</div></body>"
    assert read_all([page]) == ["Example\nCase 0\nExample\nCase 1\nExample\nCase 2"]
    pages = [f"<body><div><h1>Title {i}</h1><p>Text {i}</p>{'<h4>A quote</h4>' if i < 3 else ''}</div></body>" for i in range(9)]
    assert read_all(pages)[0] == "Title 0\nText 0\nA quote"


def test_a_lone_less_than_sign_is_text(spark):
    # Made up: comparisons that are no markup.
    page = "<article><p>if a < b then</p><p>1<2 and <b>c</b> <= d</p><p>end</p></article>"
    (row,) = main_text(spark.createDataFrame([(1, "https://a.example/1", page)], "page_id long, url string, html string")).collect()
    assert row.text == "if a < b then\n1<2 and c <= d\nend"


def test_thousands_of_nested_elements_keep_their_text(spark):
    # Made up: text before, between and after the innermost elements, and a menu deep inside.
    depth = 3000
    page = "<article>" + "".join(f"<div>in{i}" for i in range(depth)) + "<nav>menu</nav>" + "".join(f"out{i}</div>" for i in range(depth)) + "</article>"
    (row,) = main_text(spark.createDataFrame([(1, "https://a.example/1", page)], "page_id long, url string, html string")).collect()
    assert row.text.split("\n") == [f"in{i}" for i in range(depth)] + [f"out{i}" for i in range(depth)]
