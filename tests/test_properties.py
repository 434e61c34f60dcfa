"""Column expressions against plain-Python versions on generated strings.

Each example is a whole list of strings evaluated in one Spark job.
"""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weft.functions import ipv4, text, urls

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def jvm_split(line):
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def fold(ip):
    parts = ip.split(".")
    while parts and parts[-1] == "":
        parts.pop()
    if not parts or not all(re.fullmatch(r"[0-9]{1,18}", p) for p in parts):
        return None
    n = 0
    for p in parts:
        n = ((n << 8) | int(p)) & (2**64 - 1)
    return n - 2**64 if n >= 2**63 else n


@SETTINGS
@given(st.lists(st.text(alphabet=["a", "B", " ", "\t", "\r", "　", "é", "\u0301", ","], max_size=12),
                min_size=1, max_size=60))
def test_tokens(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", text.tokens(F.col("v")).alias("t")).collect()}
    assert got == {i: jvm_split(v) for i, v in enumerate(lines)}


@SETTINGS
@given(st.lists(st.one_of(
    st.lists(st.integers(0, 300), min_size=1, max_size=6).map(lambda xs: ".".join(map(str, xs))),
    st.text(alphabet=["1", "0", ".", "x", " ", "-"], max_size=10),
    st.lists(st.integers(0, 10**18 - 1), min_size=1, max_size=3).map(lambda xs: ".".join(map(str, xs)) + "."),
), min_size=1, max_size=60))
def test_ipv4(spark, ips):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ips)], "i int, v string")
    rows = df.select("i", ipv4.is_address(F.col("v")).alias("ok"),
                     ipv4.address_number(F.col("v")).alias("n")).collect()
    for r in rows:
        want = fold(ips[r.i])
        assert r.ok == (want is not None), ips[r.i]
        if want is not None:
            assert r.n == want, ips[r.i]


URL = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?([^./:?#]*)")


@SETTINGS
@given(st.lists(st.builds(
    lambda scheme, user, host, path: scheme + user + host + path,
    st.sampled_from(["http://", "HTTPS://", "h1+x-y.z://", "1http://", "http:/", ""]),
    st.sampled_from(["", "u@", "u:p@", "@"]),
    st.text(alphabet=["a", "B", ".", "_", ":", "8", "中", "-"], max_size=8),
    st.text(alphabet=["/", "t", "?", "#", "=", " ", "é"], max_size=8)), min_size=1, max_size=60))
def test_visit_urls(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    line = F.col("v")
    rows = df.select("i", urls.is_visit(line).alias("ok"), urls.subject(line).alias("s"),
                     urls.teacher(line).alias("t")).collect()
    for r in rows:
        m = URL.search(lines[r.i])
        assert r.ok == bool(m), lines[r.i]
        if m:
            assert r.s == m.group(2) and r.t == lines[r.i].rsplit("/", 1)[-1], lines[r.i]
