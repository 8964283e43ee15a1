"""Url rules and host reputations.  Hosts and outcomes are made up for the test."""

from linktime.llm import host_reputation as hr


def test_parts_and_rules(spark):
    urls = {
        "https://WWW.Example.com/en/1?x=/a#b": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "x://y.net/fr/://z": ("y.net", "/fr/://z", "net/fr/", "block"),
        "http://a.org#/en": ("a.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, bound string")
    none = spark.createDataFrame([], "host string, rate double, bound double")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in hr.judge(hr.with_host(pages), none).collect()}
    assert got == urls


def test_bad_hosts_sink_and_thin_evidence_is_shrunk(spark):
    rows = [("http://bad.spam.org/1", False)] * 60 + [("http://good.fine.org/1", True)] * 200
    rows += [(f"http://h{i // 10}.fine.org/", i % 10 > 0) for i in range(300)] + [("http://one.fine.org/", False), ("http://x.org/", None)]
    pages = hr.with_host(spark.createDataFrame(rows, "url string, good boolean"))
    known = {r.host: r for r in hr.reputations(pages).collect()}
    assert known["bad.spam.org"].bound < 0.5 < known["one.fine.org"].rate < known["good.fine.org"].rate
    verdicts = {r.host: r.verdict for r in hr.judge(pages, hr.reputations(pages)).collect()}
    assert [h for h, v in verdicts.items() if v == "block"] == ["bad.spam.org"]


def test_registered_domains(spark):
    rows = [("http://a.b.co.uk/",), ("http://a.b.com/",), ("http://localhost/",)]
    got = hr.with_host(spark.createDataFrame(rows, "url string")).collect()
    assert [(r.domain, r.suffix) for r in got] == [("b.co.uk", "co.uk"), ("b.com", "com"), ("", "localhost")]


def test_new_hosts_are_judged_by_their_domain_or_suffix(spark):
    rows = [(f"http://h{i % 6}.spam.org/", False) for i in range(300)] + [(f"http://h{i % 6}.fine.org/", True) for i in range(300)]
    rows += [(f"http://h{i % 6}.d{i % 7}.bad/", False) for i in range(300)] + [("http://10.0.0.1/", False)] * 50
    known = hr.reputations(hr.with_host(spark.createDataFrame(rows, "url string, good boolean")))
    new = {"new.spam.org": "block", "new.fine.org": "allow", "new.bad": "block", "new.org": "allow", "new.xyz": "allow", "9.9.0.1": "allow"}
    pages = hr.with_host(spark.createDataFrame([(f"http://{h}/",) for h in new], "url string"))
    assert {r.host: r.verdict for r in hr.judge(pages, known).collect()} == new


def test_one_bad_host_does_not_condemn_its_neighbours(spark):
    """Hosts of other domains vary on their own."""
    rows = [("one.blogs.org", 0, 500)] + [(f"h{h}.d{d}.org", (h + d) % 2, 20) for d in range(20) for h in range(4)]
    pages = spark.createDataFrame([(f"http://{host}/{i}", bool(good)) for host, good, n in rows for i in range(n)], "url string, good boolean")
    known = hr.reputations(hr.with_host(pages))
    asked = spark.createDataFrame([("http://one.blogs.org/",), ("http://other.blogs.org/",)], "url string")
    got = {r.host: r.verdict for r in hr.judge(hr.with_host(asked), known, [("block", "nowhere", "/")]).collect()}
    assert got == {"one.blogs.org": "block", "other.blogs.org": "allow"}


def test_registered_domains_under_long_suffixes(spark):
    urls = spark.createDataFrame([("http://a.b.ac.uk/",), ("http://x.gov.uk/",), ("http://a.b.com/",)], "url string")
    assert [(r.domain, r.suffix) for r in hr.with_host(urls).collect()] == [("b.ac.uk", "ac.uk"), ("x.gov.uk", "gov.uk"), ("b.com", "com")]
