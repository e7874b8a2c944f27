"""Addresses get their standard text without leaving the JVM."""

import ipaddress
import random

from pyspark.sql import functions as F

from telelake.functions.net import canonical_ip


def standard(text: str) -> str | None:
    try:
        return str(ipaddress.ip_address(text))
    except ValueError:
        return None


def test_addresses_have_their_standard_text(spark):
    rng = random.Random(7)
    texts = ["::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8", "1::2:3:4:5:6:7:8", "1:2:3:4:5:6:7", ":1::2", "1::2:",
             "1::2::3", ":::", ":", "2001:DB8:0:0:1:0:0:1", "2001:0db8::00001", "::ffff:10.0.0.1", "::FFFF:a00:1", "::ffff:0:0", "::10.0.0.1",
             "1:2:3:4:5:6:10.0.0.1", "1:2:3:4:5:6:7:10.0.0.1", "::10.0.0.01", "::10.0.0.256", "10.0.0.1::", "fe80::1%eth0", "fe80::1%", "fe80::1%a%b",
             "fe80::1%A/b", "::1/64", "g::1", "10.0.0.1", "10.0.0.01", "10.0.0", "", "1.2.3.4:80", "::ffff:0:10.0.0.1", "0:0:0:0:0:ffff:1:2"]
    for _ in range(3000):
        groups = [rng.choice(["0", "0", "0000", "00a", "ffff", "FFFF", "1", "10.0.0.7", "", ""]) for _ in range(rng.randint(1, 9))]
        texts.append(":".join(groups))
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", canonical_ip(F.col("text")).alias("ip"))
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert {t: ip for t, ip in found.collect()} == {t: standard(t) for t in texts}
