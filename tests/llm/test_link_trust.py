import numpy as np
import pytest

from contrail.llm.link_trust import DAMPING, judge_pages, spread_trust

ALLOW, BLOCK = ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]


@pytest.mark.parametrize("url,host,path,rule", [
    ("http://A.Example.NET/en/1?x=/de/", "a.example.net", "/en/1", "example.net/en/"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None),
    ("http://www.example.com/de/#a", "www.example.com", "/de/", "example.com/de/"),
    ("http://b.net?q=/", "b.net", "", None), ("x://É.org/fr/\n1", "É.org", "/fr/\n1", "org/fr/"),
    ("ftp://c.org#a://d.net/", "c.org", "", None), ("no address", "", "", None), ("", "", "", None), (None, "", "", None)])
def test_addresses_and_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, None, "x", 0.5)], "page_id long, url string, html string, host string, trust double")
    row = judge_pages(pages, ALLOW, BLOCK).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == ("allow" if rule is None or rule in ALLOW else "block")


def dense_scores(hosts, links, seeds, steps):
    """The same flow by matrices over all hosts."""
    at = {h: i for i, h in enumerate(hosts)}
    own = np.array([seeds.get(h, (0, 0)) for h in hosts], float)
    unsettled, out = 1 - own.sum(1), []
    for kind, edges in enumerate([links, [(b, a) for a, b in links]]):
        moves = np.zeros((len(hosts),) * 2)
        for a, b in edges:
            moves[at[b], at[a]] = 1 / sum(x == a for x, _ in edges)
        begun = np.stack([own[:, kind], np.ones(len(hosts))], 1)
        received = np.zeros_like(begun)
        for _ in range(steps):
            received = moves @ ((1 - DAMPING) * begun + DAMPING * unsettled[:, None] * received)
        share = np.divide(received[:, 0], received[:, 1], out=np.zeros(len(hosts)), where=received[:, 1] > 0)
        out.append(own[:, kind] + DAMPING * unsettled * share)
    return {h: (pytest.approx(out[0][i]), pytest.approx(out[1][i])) for h, i in at.items()}


def test_scores_match_a_dense_calculation(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "c"), ("d", "b"), ("c", "f"), ("f", "d")]
    seeds = {"a": (1.0, 0.0), "c": (0.0, 0.5), "e": (0.25, 0.75)}
    got = spread_trust(spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
                       spark.createDataFrame(links, "source string, target string"), steps=5)
    assert {r.host: (r.trust, r.distrust) for r in got.collect()} == dense_scores("abcdef", links, seeds, 5)


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    link = '<a HREF="http://bad.net/x">a</a> <a href="/local">b</a>'
    pages = [(i, f"http://bad.net/{i}", None) for i in range(3)] + [(9, "http://friend.io/", link), (10, "http://quiet.io/", "<a>")]
    got = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), ALLOW, BLOCK).collect()
    by_host = {r.host: r for r in got}
    assert by_host["friend.io"].distrust > by_host["quiet.io"].distrust == 0
    assert len(got) == 5 and by_host["bad.net"].verdict == "block"


def test_verdicts_do_not_depend_on_the_number_of_links(spark):
    links = lambda *hosts: "".join(f'<a href="http://{h}/">' for h in hosts)
    pages = [("http://bad.net/", links(*(f"far{i}.io" for i in range(9))))]
    pages += [(f"http://friend{i}.io/", links("bad.net", "example.com")) for i in range(2)]
    pages += [(f"http://fan{i}.io/", links("bad.net")) for i in range(12)]
    pages += [(f"http://example.com/de/{i}", links("far1.io", "far2.io")) for i in range(9)] + [("http://example.com/en/", None)]
    pages += [("http://guide.io/", links("bad.net", *(f"far{i}.io" for i in range(9)))), ("http://far1.io/", None)]
    pages += [(f"http://www.example.com/{x}/", None) for x in ("de", "en", "fr", "it")]
    got = judge_pages(spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string"), ALLOW, BLOCK).collect()
    verdicts = {(r.host, r.path): r.verdict for r in got}
    blocked = {h for h, _ in verdicts if h.startswith(("fan", "friend"))}
    assert len(blocked) == 14 and all(verdicts[h, "/"] == "block" for h in blocked)
    assert verdicts["example.com", "/en/"] == "block"  # nine of its ten pages are
    assert verdicts["guide.io", "/"] == verdicts["far1.io", "/"] == "allow"


def test_empty_table(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), ALLOW, BLOCK).count() == 0
