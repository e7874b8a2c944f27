"""Reports over enriched flows run the enrichment joins once."""

from telelake.plans import queries as Q


def parses(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")


def test_frequent_hostnames_are_read_from_stored_counts(spark, small_root):
    assert parses(Q.approx_top_hostnames_fleet(spark, small_root)) == 0


def test_destinations_and_their_hostnames_come_from_one_pass(spark, small_root):
    table = Q.I.network_table(spark, small_root, ["host_id", "date", "dst_ip", "bytes", "hostname"])
    assert parses(Q.top_destinations_per_host_day(spark, small_root)) == parses(table)
