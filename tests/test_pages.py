"""Tests for HTML parsing and selectors, using synthetic and deliberately malformed pages."""

from random import Random

import pyarrow as pa
import pytest

from hirelake.pages.elements import ELEMENT_TYPE, PAGE_TYPE, flatten, parse_html_batches
from hirelake.pages.fields import extract_fields
from hirelake.pages.layouts import FULL_LAYOUT
from hirelake.pages.selectors import all_texts, parse_fetched_pages


def extract_tag_texts(source, tag):
    text, rows = flatten(source)
    elements = [dict(zip(ELEMENT_TYPE.names, row, strict=True)) for row in rows]
    return [
        text[element["start"] - 1 :][: element["length"]]
        for element in elements
        if element["tag"] == tag
    ]


@pytest.mark.parametrize(
    ("source", "tag", "texts"),
    [
        ("<div> a <b>b</b>c<br>d &nbsp; e\n f</div>", "div", ["a bc\nd e f"]),
        ("<p>one<p>two<div>three</div>", "p", ["one", "two"]),
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e", "li", ["a", "b\nc", "c", "d"]),
        ("<table><tr><td>a<td><div>b<tr><td>c</table>d", "td", ["a", "b", "c"]),
        ("<div>a</span>b</p>c</div></div>d", "div", ["ab\nc"]),
        ("<span><div>a</span>b</div>c", "div", ["ab"]),
        ("<h1>a</h2>b<h1>c<h2>d", "h1", ["a", "c"]),
        ("<div/>a<svg><path/>b</svg>", "div", ["a\nb"]),
        ("<div>a</body></html>b", "div", ["ab"]),
        (
            "<div>1 < 2 <3 &lt;b&gt; &#233;&eacute &bogus;</div>",
            "div",
            ["1 < 2 <3 <b> éé &bogus;"],
        ),
        ("<div>a<!-->b<!-- <div> --!>c<?x?>d<!-- open", "div", ["abcd"]),
        ("<div title='>'>a<SCRIPT>'</div>'</script >b<b class='cut", "div", ["ab"]),
        ("<head><title><div>x</div></title></head>y", "body", ["y"]),
        ("<textarea><div>x</div></textarea>", "div", []),
        (
            "<template><h1>{{title}}</h1><template></template><h1>x</h1></template><h1>real</h1>",
            "h1",
            ["real"],
        ),
        (
            "<iframe><a>x</a></iframe><noembed><a>y</a></noembed><noframes><a>z</a></noframes><a>b</a>",
            "a",
            ["b"],
        ),
        ("<h1>Data <td>Engineer</td></h1>", "h1", ["Data Engineer"]),
        ("<div>" * 5000 + "deep", "body", ["deep"]),
        ("<p>&#" + "9" * 5000, "div", []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_element_text_matches_browser_parsing(source, tag, texts):
    assert extract_tag_texts(source, tag) == texts


def test_fuzzed_html_yields_trimmed_in_bounds_text_spans():
    rng = Random(2)
    tags = "a b body br dd div h1 h2 head html li option p script select svg table td textarea title tr ul".split()
    tags += ["iframe", "template"]
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} a='>'/>", "<{}")
    ]
    fragments += [
        "<",
        ">",
        "<!--",
        "-->",
        "&",
        "&#0;",
        "&#xD800;",
        "'",
        "=",
        " ",
        "\n",
        "\0",
        *["mot"] * 20,
    ]
    for _ in range(5000):
        text, rows = flatten("".join(rng.choices(fragments, k=rng.randrange(30))))
        for element in (
            dict(zip(ELEMENT_TYPE.names, row, strict=True)) for row in rows
        ):
            element_text = text[element["start"] - 1 :][: element["length"]]
            assert (
                element_text == element_text.strip()
                and len(element_text) == element["length"]
            )


def test_css_and_xpath_selectors_return_expected_text(spark):
    source = """
        <div id="box" class="a  b"><p>p1</p><div>d1</div><div lang="fr-FR"><span>s1</span></div><p>l'été</p></div>
        <div class="ab"><span>s2</span></div>
    """
    expected = {
        "#box > div": ["d1", "s1"],
        "div.a.b span": ["s1"],
        ".a > span": [],
        "p + div": ["d1"],
        "div ~ p": ["l'été"],
        "[lang]": ["s1"],
        "[lang^=fr][lang$='FR']": ["s1"],
        ".b > :first-child": ["p1"],
        ".b > *:last-child": ["l'été"],
        ".b div:nth-child(2)": ["d1"],
        ".b div:nth-of-type(2)": ["s1"],
        "//div[@id='box']/div[2]": ["s1"],
        "//div[contains(@class, 'a') and @id]//span": ["s1"],
        "//p[contains(text(), \"l'été\") or contains(text(), 'none')]": ["l'été"],
        "//div[contains(text(), 'd1')]/following-sibling::*": ["s1", "l'été"],
        "//div[contains(text(), 's1')]": [],
    }
    page_df = parse_fetched_pages(
        spark.createDataFrame([(source,)], "html string"), expected
    )
    assert (
        dict(
            zip(
                expected, page_df.select(*map(all_texts, expected)).first(), strict=True
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "selector",
    ["", "a, b", "a:hover", "div >", "//div[last()]", "//div/following-sibling::p[1]"],
)
def test_unsupported_selectors_raise_value_error(spark, selector):
    with pytest.raises(ValueError, match="upported"):
        all_texts(selector)


def test_full_layout_reads_fields_by_position(spark):
    source = """
        <h1 class="x-JobViewTitle">Cariste</h1><a href="/fr/companies/acme">Acme</a>
        <div class="JobViewInfos"><div>Lyon</div><p>-</p><div>CDI</div><div>2 ans</div><div>30k</div></div>
        <div>Publiée hier</div>
    """
    row = extract_fields(
        spark.createDataFrame([(source,)], "html string"), FULL_LAYOUT
    ).first()
    assert (row.title, row.company, row.location, row.contract_type) == (
        "Cariste",
        "Acme",
        "Lyon",
        "CDI",
    )
    assert (row.category, row.experience, row.salary, row.date_text) == (
        None,
        "2 ans",
        "30k",
        "Publiée hier",
    )


def test_inert_elements_count_as_siblings_and_xpath_text_uses_first_node(spark):
    source = "<div><script></script><template><p>x</p></template><p>a<br>Lieu</p><p>Lyon</p></div>"
    expected = {
        "p:nth-child(4)": ["Lyon"],
        "//p[contains(text(), 'Lieu')]/following-sibling::p": [],
        "//p[contains(string-join(text()), 'Lieu')]/following-sibling::p": ["Lyon"],
    }
    page_df = parse_fetched_pages(
        spark.createDataFrame([(source,)], "html string"), expected
    )
    assert (
        dict(
            zip(
                expected, page_df.select(*map(all_texts, expected)).first(), strict=True
            )
        )
        == expected
    )


def test_peak_memory_does_not_scale_with_batch_size():
    def measure_peak_bytes(page_count):
        batch = pa.array(["<p>word</p>" * 20] * page_count)
        baseline_bytes = pa.total_allocated_bytes()
        return max(
            pa.total_allocated_bytes() - baseline_bytes
            for _ in parse_html_batches([batch])
        )

    assert measure_peak_bytes(2000) <= 1.5 * measure_peak_bytes(100)


def test_page_order_is_preserved_across_batches():
    sources = [f"<p>{number}</p>" for number in range(130)]
    batches = [
        pa.array(chunk, pa.string()) for chunk in (sources[:70], [], sources[70:])
    ]
    assert pa.concat_arrays(list(parse_html_batches(batches))) == pa.array(
        [flatten(page) for page in sources], PAGE_TYPE
    )
