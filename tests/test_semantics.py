"""Edge semantics and invariants of the jobs, on small made-up inputs and on the samples."""

from pyspark.sql import functions as F

from casewatch.operators import alerts as al
from casewatch.operators import attribution as attr
from casewatch.operators import trends as tr
from casewatch.plans import attribution, traffic
from casewatch.sources.tables import SOURCE_SCHEMAS, read_source
from tests.fixtures import ts, write_sources


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_case_window_needs_load_and_creation_day(spark):
    rows = [
        ("A", "t", 1, "n", 10, ts("20261006"), "20261009"),  # created before the case day, loaded after history
        ("A", "t", 1, "n", 11, ts("20261009"), "20261007"),  # loaded before the case day
        ("A", "t", 1, "n", 12, ts("20261009"), "20261009"),  # in the window
        ("A", "t", 1, "n", 13, None, "20261009"),            # no creation time
    ]
    src = write_sources(spark, {"case_calls": rows})
    lk = attribution.case_day_app_likelihood(spark, src).collect()
    assert [(r.create_date, r.app_order_cnt) for r in lk] == [("20261009", 1)]
    gap = {(r.ds, r.create_date): r.call_rows for r in attribution.case_calls_window_gap(spark, src).collect()}
    assert gap == {("20261009", "20261006"): 1, ("20261009", None): 1}


def test_seller_with_two_nicks_is_one_seller(spark):
    rows = [("A", "t", 1, "old", 10, ts("20261001"), "20261001"), ("B", "t", 1, "new", 11, ts("20261002"), "20261002")]
    src = write_sources(spark, {"case_calls": rows})
    calls = read_source(spark, src, "case_calls")
    prior = attr.seller_app_prior(calls, "20261007", "20261009").collect()
    assert sorted((r.appkey, r.seller_nick, r.app_prior_prob) for r in prior) == [("A", "old", 0.5), ("B", "old", 0.5)]
    conflicts = attribution.seller_nick_conflicts(spark, src).collect()
    assert [(r.seller_id, r.nick_count, r.nicks, r.first_ds, r.last_ds) for r in conflicts] == [
        (1, 2, ["new", "old"], "20261001", "20261002")]


def test_app_identity_is_exact_and_null_never_flags(spark):
    base, nxt = "20261008", "20261009"

    def row(app, title, share, day):
        return (day, app, title, 1, 10, share, 500, None, None, None, "20261010")

    rows = [row("a", "T", "50%", base), row("a", "T ", "50%", base), row("b", None, "50%", base),
            row(None, "X", "50%", base), row("c", "C", "N/A", base), row("d", "D", " 25%", base), row("e", "E", "25", nxt)]
    report = spark.createDataFrame(rows, SOURCE_SCHEMAS["app_case_report"])
    flagged = {(r.appkey, r.title) for r in al.level_alert(report, min_sellers=10**9).collect()}
    assert flagged == {("a", "T"), ("a", "T "), ("d", "D")}


def test_zero_peak_prints_infinite_even_without_a_value(spark):
    series = [("ip1", "20261010", "\\N"), ("ip2", "20261010", " 007 "), ("ip2", "20261009", "0"),
              ("ip3", "20261010", "5"), ("ip3", "20261009", "10"), ("ip3", "20261010", "20")]
    src = write_sources(spark, {"ip_series": series})
    got = sorted(tuple(r) for r in traffic.ip_change_vs_peak(spark, src).collect())
    assert got == [("ip1", "20261010", None, "+∞"), ("ip2", "20261010", 7, "+∞"),
                   ("ip3", "20261010", -5, "-50%"), ("ip3", "20261010", 10, "100%")]


def test_unknown_covered_count_gives_null_ratio(spark):
    df = spark.createDataFrame([(None, 5), (0, 5), (10, None), (None, None), (8, 2)], "owner_id_cnt long, new_owner_cnt long")
    got = [r.new_owner_ratio for r in tr.new_member_ratio(df).collect()]
    assert got == [None, "MISS_OWNER_INFO", "MISS_OWNER_INFO", "MISS_OWNER_INFO", "25%"]


def test_duplicates_and_partitioning_change_nothing(spark, sf001):
    calls = read_source(spark, sf001, "case_calls")
    doubled = calls.unionByName(calls).repartition(13)
    for c in (calls, doubled):
        prior = attr.seller_app_prior(c, "20261007", "20261009")
        post = attr.seller_app_posterior(c, prior, "20261008")
        if c is calls:
            ref_prior, ref_post = prior, post
    assert _same(prior, ref_prior) and _same(post, ref_post)


def test_shares_sum_to_one_within_rounding(spark, sf001):
    prior = attr.seller_app_prior(read_source(spark, sf001, "case_calls"), "20261007", "20261009")
    sums = (prior.where(F.col("seller_id").isNotNull() & F.col("app_prior_prob").isNotNull())
            .groupBy("seller_id").agg(F.sum("app_prior_prob").alias("s"), F.count(F.lit(1)).alias("n")))
    assert sums.where(F.abs(F.col("s") - 1) > F.col("n") * 0.000005 + 1e-9).count() == 0


def test_raising_a_threshold_never_adds_rows(spark, sf001):
    low = traffic.ip_threshold_gate(spark, sf001, minimums={"order_id_cnt_uv": 20, "owner_id_cnt": 10, "diff_owner_cnt": 5})
    high = traffic.ip_threshold_gate(spark, sf001, minimums={"order_id_cnt_uv": 40, "owner_id_cnt": 10, "diff_owner_cnt": 5})
    assert high.exceptAll(low).count() == 0 and low.count() >= high.count() > 0
