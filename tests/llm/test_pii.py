"""Personal data: spans against a plain search, checksums, masking.  All data here is made up for the test."""

import re

import pytest

from linktime.llm import pii


def luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def digits(v):
    return re.sub("[^0-9]", "", v)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
}

TEXTS = [
    None, "", " ", "plain words only",
    "é mail a.b@mail.example.com, a@b.c_d@e.f..g@h.i and a@b or @x.y",
    "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 000.00.0.09 1.2.3 99999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111 5 4111111111111111 4111111111111111",
    "5 5 5 4111 1111 1111 1111", "1" * 40 + " 4" + "0" * 15, "+1 (415) 555-2671, +1 2 +44.20.7946.0958 end +12345678901234567",
    "+1 415 555 2671 10.0.0.1 4111111111111111x4111111111111111", "😀 a@b.co 😀 +49 30 1234567.",
    "x" * 2_000 + "@" + "y" * 2_000, "7" * 2_000, "1." * 2_000, "+1 " * 2_000, "a@b.c " * 500,
]


def plain_spans(text, kind):
    pattern, ok = PLAIN[kind]
    return [(m.start(), m.end()) for m in re.finditer(pattern, text or "") if ok(m[0])]


@pytest.fixture(scope="module")
def found(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    return {r.doc_id: r.pii for r in pii.find_pii(df).collect()}


@pytest.mark.parametrize("kind", PLAIN)
def test_spans_equal_a_plain_search(found, kind):
    for i, text in enumerate(TEXTS):
        assert [(s.start, s.end) for s in found[i][kind]] == plain_spans(text, kind), (kind, (text or "")[:60])


def test_very_long_runs_take_linear_time(spark):
    texts = ["x" * 500_000, "7" * 500_000, "1.2.3.4 " * 20_000, "+1 " * 200_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.pii for r in pii.find_pii(df).collect()}
    assert len(got[2].ip) == 20_000 and got[2].ip[-1].end == 8 * 20_000 - 1
    assert not any(got[i][k] for i in (0, 1, 3) for k in pii.KINDS)


def test_checksums_and_context(spark):
    texts = ["GB82 WEST 1234 5698 7654 32 is the account", "GB82 WEST 1234 5698 7654 33", "my ssn: 078-05-1120",
             "part 078-05-1120", 'token = "0a1b2c3d4e5f6a7b"', "commit 0a1b2c3d4e5f6a7b", "call 415 555 2671 now"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [k for k in pii.KINDS if r.pii[k]] for r in pii.find_pii(df).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["national_id"], 3: [], 4: ["secret"], 5: [], 6: ["local_phone"]}


def test_masking_leaves_nothing_and_changes_nothing_else(spark):
    texts = ["write to a@b.co or b@c.de now", "no data é", None, "", "4111 1111 1111 1111 4111 1111", "ip 10.0.0.1."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.mask_pii(df).collect()}
    assert got == {0: "write to [EMAIL] or [EMAIL] now", 1: "no data é", 2: None, 3: "", 4: texts[4], 5: "ip [IP]."}


def test_job_on_odd_rows_and_an_empty_table(spark, tmp_path):
    rows = [(1, "a@b.co", "en", 1), (1, "a@b.co", "en", 1), (None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, pii int")
    df.write.parquet(f"{tmp_path}/full/documents.parquet")
    df.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    got = pii.document_pii(spark, f"{tmp_path}/full").collect()
    assert sorted(r.spans for r in got) == ["", "email:0:6", "email:0:6"]
    assert pii.document_pii(spark, f"{tmp_path}/none").count() == 0


def test_context_reaches_over_other_spans(spark):
    texts = ["SSN: 123-45-6789, 987-65-4321", "123-45-6789, 987-65-4321 ssn", "ssn 123-45-6789" + " " * 30 + "987-65-4321",
             "call 415 555 2671, 415 555 2672, 415 555 2673"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.mask_pii(df).collect()}
    assert got == {0: "SSN: [NATIONAL_ID], [NATIONAL_ID]", 1: "[NATIONAL_ID], [NATIONAL_ID] ssn",
                   2: "ssn [NATIONAL_ID]" + " " * 30 + "987-65-4321", 3: "call [LOCAL_PHONE], [LOCAL_PHONE], [LOCAL_PHONE]"}
    assert [len(r.pii.national_id) + len(r.pii.local_phone) for r in pii.find_pii(df).orderBy("doc_id").collect()] == [2, 2, 1, 3]


def test_account_numbers_end_where_their_country_says(spark):
    """Published example numbers."""
    texts = ["AT61 1904 3002 3457 3201 BIC", "GB82WEST12345698765432 AND", "GB82 WEST 1234 5698 7654 33", "NO93 8601 1117 947"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in pii.mask_pii(df).orderBy("doc_id").collect()] == ["[IBAN] BIC", "[IBAN] AND", texts[2], "[IBAN]"]


def test_masks_are_no_context_and_columns_keep_their_names(spark):
    df = spark.createDataFrame([("+1 415 555 2671, 415 555 2672", "a", 1, 2.0)], "text string, _digits string, row int, digits double")
    got = pii.mask_pii(df)
    assert got.columns == df.columns and tuple(got.first()) == ("[PHONE], 415 555 2672", "a", 1, 2.0)
    assert pii.find_pii(df).columns == [*df.columns, "pii"] and len(pii.find_pii(df).first().pii.local_phone) == 0
