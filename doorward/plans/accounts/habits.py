"""Model of the hosts an account is expected to access, learned from accounts that share its home hosts.

Each account is represented by a few home hosts: those it accesses on many days and few other accounts use. For
each home host, the model stores the share of its accounts that access every other host. This takes one row per
access and home host, so very active accounts and popular hosts do not cause a quadratic join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doorward.functions.times import utc_day
from doorward.operators.lookup import lookup
from doorward.operators.verdicts import get_latest_verdicts
from doorward.session import pin
from doorward.sources.partitioned import PartitionedTable

HOMES_PER_ACCOUNT = 5

# Smoothing weight given to overall host popularity. It keeps every score finite.
_POPULARITY_SHARE = 0.02

_ACCESS_KEY = ["account", "host"]
_MODEL_SCHEMAS = {
    "homes": {"account": "string", "home": "string", "weight": "double"},
    "habits": {"home": "string", "host": "string", "share": "double"},
    "hosts": {"host": "string", "popularity": "double"},
}


class HostAccessModel:
    """Persisted host access model. Its three tables are replaced together, so scoring never mixes training runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.homes, self.habits, self.hosts = (
            PartitionedTable(spark, path, schema, {"bucket": F.lit(0)}, name)
            for name, schema in _MODEL_SCHEMAS.items()
        )

    def fit(
        self, logins: DataFrame, homes_per_account: int = HOMES_PER_ACCOUNT
    ) -> None:
        accesses = pin(
            logins.groupBy(*_ACCESS_KEY).agg(
                F.count_distinct(utc_day("event_time")).alias("days")
            )
        )
        num_accounts = accesses.select("account").distinct().count()
        hosts = pin(
            accesses.groupBy("host").agg(
                (F.count("*") / (num_accounts + 1)).alias("popularity")
            )
        )
        by_account = Window.partitionBy("account")
        homes = pin(
            lookup(accesses, hosts, ["host"])
            .withColumn("weight", F.col("days") * F.log("popularity") ** 2)
            .withColumn(
                "rank",
                F.row_number().over(by_account.orderBy(F.desc("weight"), "host")),
            )
            .filter(F.col("rank") <= homes_per_account)
            .withColumn("weight", F.col("weight") / F.sum("weight").over(by_account))
            .select("account", F.col("host").alias("home"), "weight")
        )
        # Access on a single day may itself be an intrusion, so it gets about half the weight of daily access.
        weighted_usage = F.sum(F.col("weight") * F.col("days") / (F.col("days") + 1))
        host_usage = (
            lookup(accesses, homes, ["account"])
            .groupBy("home", "host")
            .agg(weighted_usage.alias("use"))
        )
        home_weights = homes.groupBy("home").agg(F.sum("weight").alias("residents"))
        access_shares = lookup(host_usage, home_weights, ["home"]).withColumn(
            "share", F.col("use") / F.col("residents")
        )
        model_tables = {
            self.homes: homes,
            self.habits: access_shares,
            self.hosts: hosts,
        }
        PartitionedTable.replace_together(
            {table: table.stage(df) for table, df in model_tables.items()}
        )

    def score(self, accesses: DataFrame) -> DataFrame:
        """Add ``score``, the negative log-likelihood of each access. Unknown accounts and hosts are dropped."""
        known_accesses = lookup(
            lookup(accesses, self.hosts.read(), ["host"]),
            self.homes.read(),
            ["account"],
        )
        affinity = F.zeroifnull(F.sum(F.col("weight") * F.col("share")))
        likelihood = (1 - _POPULARITY_SHARE) * affinity + _POPULARITY_SHARE * F.max(
            "popularity"
        )
        with_shares = lookup(
            known_accesses, self.habits.read(), ["home", "host"], "left"
        )
        return with_shares.groupBy(*accesses.columns).agg(
            F.round(-F.log(likelihood), 9).alias("score")
        )


def get_first_accesses(
    logins: DataFrame, verdicts: DataFrame, since: datetime
) -> DataFrame:
    """Return account-host pairs first seen at or after ``since``. ``label`` flags any login from a hostile IP."""
    labeled_logins = lookup(
        logins, get_latest_verdicts(verdicts).select("ip", "hostile"), ["ip"], "left"
    )
    return (
        labeled_logins.groupBy(*_ACCESS_KEY)
        .agg(
            F.min("event_time").alias("first_login_at"),
            F.count("*").alias("logins"),
            F.bool_or("hostile").alias("label"),
        )
        .filter(F.col("first_login_at") >= since)
    )
