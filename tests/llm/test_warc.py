"""Archives: exact round trip, and recovery from damage made for the test."""

import gzip
import random
import time

from linktime.llm import warc


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", b"same"), (7, None, b"same"), (3, "http://b/\r\nX: y", b"same"), (4, "u", None), (5, "u", b""),
            (6, "u", bytes(range(256)) * 70_000), (None, "u", b"alone"), (8, "u", b"WARC/1.1\r\n\r\n\r\n")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload binary"), f"{tmp_path}/out")
    got = warc.read_archives(spark, f"{tmp_path}/out").collect()
    assert not [r for r in got if r.fault]
    found = {r.headers["WARC-Record-ID"][10:-1]: r for r in got}
    assert len(got) == len(found) == len(rows)
    for page, _, payload in rows:
        r = found[str(page)]
        holder = {1: "7", 3: "7", 4: "5"}.get(page)
        assert r.headers.get("WARC-Refers-To") == (holder and f"<urn:page:{holder}>")
        assert r.headers["WARC-Payload-Digest"] == f"sha1:{warc.digest(payload or b'')}"
        assert bytes(r.payload) == (b"" if holder else payload or b"")


def test_damage_costs_only_what_it_touches():
    members = [warc.record(i, "u", f"page {i} ".encode() * 50, None, "2030-01-01T00:00:00Z") for i in range(6)]
    plain = [gzip.decompress(m) for m in members]
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 0xFF
    data = b"junk" + members[0] + bytes(broken) + members[2] + plain[3] + plain[4][:-30] + members[5][:40] + members[5]
    found = list(warc.salvage(data))
    assert [f[3]["WARC-Record-ID"] for f in found if not f[2]] == [f"<urn:page:{i}>" for i in (0, 2, 3, 5)]
    assert sum(f[1] for f in found) == len(data)
    assert [f[1] for f in found if f[2]] == [4, len(broken), len(plain[4]) - 30 + 40]
    assert list(warc.salvage(b"")) == []


def test_reading_time_is_in_proportion_to_size():
    def seconds(n):
        data = b"".join(warc.record(i, "u", random.Random(i).randbytes(20_000), None, "2030-01-01T00:00:00Z") for i in range(n))
        start = time.perf_counter()
        assert sum(f[2] is None for f in warc.salvage(data)) == n
        return time.perf_counter() - start
    assert seconds(4000) < 16 * seconds(1000)
