"""Tests for password spraying, lateral movement and unusual host access. All accounts and hosts are synthetic."""

from collections import defaultdict
from itertools import product

from doorward.plans.accounts import queries
from doorward.plans.accounts.habits import HostAccessModel
from doorward.sources.catalog import create_literal_dataframe, read_table
from tests.compare import rows
from tests.samples import DAY, HOUR, TICK, at, login_row


def test_spray_alert_fires_at_six_attempts_per_hour_and_is_high_severity_at_eleven(job):
    def make_failed_logins(ip, num_accounts, seconds=10):
        return [
            login_row(seconds, f"{ip}-{i}", f"host-{i % 2}", ip, "login_fail")
            for i in range(num_accounts)
        ]

    logins = [
        *make_failed_logins("five", 5) * 2,
        login_row(HOUR, "sixth", None, "five", "login_fail"),
        *make_failed_logins("six", 5),
        login_row(HOUR - TICK, "sixth", None, "six", "login_fail"),
        *(
            login_row(seconds, f"six-{i}", "other", "six")
            for i, seconds in enumerate([10, 10 + TICK, HOUR])
        ),
        *make_failed_logins("ten", 10),
        *(login_row(0, "admin", "portal", f"bot-{i}", "login_fail") for i in range(11)),
    ]
    assert rows(job("account_spray_alerts", account_events=logins)) == [
        (at(0), "many_accounts", "six", 6, "medium", 6, 2, 1),
        (at(0), "many_accounts", "ten", 10, "medium", 10, 2, 0),
        (at(0), "many_addresses", "admin", 11, "high", 11, 1, 0),
    ]


def test_taint_propagates_only_forward_in_time(job):
    logins = [
        login_row(0, "ann", "earlier"),
        login_row(1, "ann", "mail", "bad"),
        login_row(1, "same time", "mail"),
        *[login_row(2, "bo", "mail", None)] * 2,
        login_row(2, "bo", "same time"),
        login_row(3, "bo", "files"),
        login_row(4, "bo", "refused", action="login_fail"),
        login_row(9, "cy", "files", "bad"),
    ]
    assert rows(
        job(
            "compromise_reach",
            account_events=logins,
            blacklist=[("bad", "x"), ("bad", "y")],
        )
    ) == [
        ("account", "ann", at(1), 1, True),
        ("account", "bo", at(2), 3, False),
        ("account", "cy", at(9), 1, True),
        ("host", "files", at(3), 2, True),
        ("host", "mail", at(1), 3, True),
    ]


def test_compromise_reach_matches_chronological_scan_of_logins(spark, data_dir):
    blacklisted_ips = {
        ip for (ip,) in rows(read_table(spark, data_dir, "blacklist"), "ip")
    }
    logins = read_table(spark, data_dir, "account_events").filter("action = 'login_ok'")
    tainted = defaultdict(list)
    required_columns = ["event_time", "account", "host"]
    for event_time, account, host, ip in rows(
        logins.dropna(subset=required_columns), *required_columns, "ip"
    ):
        nodes = ("account", account), ("host", host)
        if ip in blacklisted_ips or any(
            node in tainted and tainted[node][0][0] < event_time for node in nodes
        ):
            for node in nodes:
                tainted[node].append((event_time, ip in blacklisted_ips))
    expected = [
        (*node, hits[0][0], len(hits), any(is_direct for _, is_direct in hits))
        for node, hits in tainted.items()
    ]
    assert rows(queries.compromise_reach(spark, data_dir)) == sorted(expected)


def test_cross_team_host_is_more_anomalous_than_new_same_team_host(
    spark, tables, folder
):
    history = [
        login_row(-day * DAY, f"{team}-{member}", host)
        for team, member, day in product("ab", range(4), (8, 9))
        for host in ("portal", f"{team}-main", *[f"{team}-lab"] * (member > 0))
    ]
    recent_logins = [
        login_row(-7 * DAY, "a-0", "a-lab", "home"),
        login_row(1, "a-0", "b-lab", "home"),
        login_row(0, "a-0", "b-lab", "bad"),
    ]
    unscored_logins = [
        login_row(0, "a-0", "a-main"),
        login_row(0, "a-0", "new host"),
        login_row(0, "new account", "portal"),
    ]
    verdicts = [("bad", True, at(0)), ("home", False, at(0))]
    data_dir = tables(
        account_events=history + recent_logins + unscored_logins, ip_verdicts=verdicts
    )
    same_team, cross_team = rows(queries.unusual_host_access(spark, data_dir, folder))
    assert same_team[:5] == ("a-0", "a-lab", at(-7 * DAY), 1, False)
    assert cross_team[:5] == ("a-0", "b-lab", at(0), 2, True)
    assert 0 < same_team[5] < cross_team[5] < float("inf")

    new_access_df = create_literal_dataframe(
        spark, [("a-0", "b-lab")], {"account": "string", "host": "string"}
    )
    assert rows(
        HostAccessModel(spark, f"{folder}/host_model").score(new_access_df), "score"
    ) == [cross_team[5:]]


def test_malicious_access_scores_higher_than_benign_access(spark, recorded_dir):
    scored_rows = rows(
        queries.unusual_host_access(spark, recorded_dir.replace("sf0.01", "sf0.1")),
        "label",
        "score",
    )
    malicious, benign = (
        [score for label, score in scored_rows if label is target_label]
        for target_label in (True, False)
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a, b in product(malicious, benign))
    assert min(len(malicious), len(benign)) >= 30 and u_statistic >= 0.8 * len(
        malicious
    ) * len(benign)


def test_unusual_host_access_is_empty_without_logins(spark, empty_dir):
    assert rows(queries.unusual_host_access(spark, empty_dir)) == []
