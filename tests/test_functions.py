"""Column expressions on hand-made edge cases."""

from pyspark.sql import functions as F

from weft.functions import ipv4, text, urls


def test_tokens_follow_jvm_split(spark):
    cases = {
        "a b": ["a", "b"], "a  b": ["a", "", "b"], " a": ["", "a"], "a b  ": ["a", "b"],
        "": [""], "   ": [], "a\tb\t": ["a\tb\t"], "x\r": ["x\r"], "　a b": ["　a", "b"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.t for r in df.select("v", text.tokens(F.col("v")).alias("t")).collect()}
    assert got == cases


def test_utf8_decoding_replaces_invalid_bytes(spark):
    # deliberately corrupted bytes, made up for the test
    raw = b"a\xffb c\xe4\xb8"
    df = spark.createDataFrame([(bytearray(raw),)], "value binary")
    assert df.select(text.utf8_text(F.col("value"))).first()[0] == raw.decode("utf-8", "replace")


def test_ipv4_fold(spark):
    cases = {"0.0.0.0": 0, "255.255.255.255": 4294967295, "010.0.0.1": 167772161, "1.2.3": 66051,
             "1.2.3.256": 16909056, "1.2.3.4.": 16909060, "1.2.3.4.5": 4328719365,
             "114.215.43.42": 1926703914}
    bad = ["a.b.c.d", "", "-", " 1.2.3.4", "1..2", ".1.2", "1.2.3.x", "::1", "1.2.3.4 "]
    df = spark.createDataFrame([(k,) for k in [*cases, *bad]], "ip string")
    rows = df.select("ip", ipv4.is_address(F.col("ip")).alias("ok"),
                     ipv4.address_number(F.col("ip")).alias("n")).collect()
    for r in rows:
        if r.ip in cases:
            assert r.ok and r.n == cases[r.ip], r
        else:
            assert not r.ok, r


def test_ipv4_fold_wraps_in_64_bits(spark):
    ip = "999999999999999999.999999999999999999"
    expected = ((999999999999999999 << 8) | 999999999999999999) & (2**64 - 1)
    expected -= 2**64 if expected >= 2**63 else 0
    df = spark.createDataFrame([(ip,)], "ip string")
    assert df.select(ipv4.address_number(F.col("ip"))).first()[0] == expected


def test_visit_urls(spark):
    cases = {
        "http://php.example.com/a/b?x=1#t": ("php", "b?x=1#t"),
        "http://php.example.com/a/": ("php", ""),
        "http://big_data.example.com/a": ("big_data", "a"),
        "http://localhost/a": ("localhost", "a"),
        "http://php.example.com": ("php", "php.example.com"),
        "http://PHP.example.com:80/a b": ("PHP", "a b"),
        # user info in a URL; the credentials are made up for the test
        "https://user:pw@bigdata.example.cn/t": ("bigdata", "t"),
        "http://bigdata.edu360.cn/laozhao": ("bigdata", "laozhao"),
        "a://": ("", ""), "x+y.z-1://@": ("", "@"), "http:///a@b": ("", "a@b"), "http://\n/a\n": ("\n", "a\n"),
    }
    bad = ["junk", " http://php.example.com/a", "", "1http://x/y", "http:/x/y", "://x/y", "x y://z", "\nhttp://x/y"]
    df = spark.createDataFrame([(k,) for k in [*cases, *bad]] + [(None,)], "line string")
    line = F.col("line")
    rows = df.select("line", urls.is_visit(line).alias("ok"), urls.subject(line).alias("s"),
                     urls.teacher(line).alias("t")).collect()
    for r in rows:
        if r.line in cases:
            assert r.ok and (r.s, r.t) == cases[r.line], r
        else:
            assert r.ok is False, r
    assert "@" not in str(urls.is_visit(line))  # user and host, dear to search for, do not decide it
