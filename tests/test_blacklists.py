"""Tests for IP blacklists and blocked CIDR ranges, with hand-computed results for ties and boundary cases."""

from tests.compare import rows
from tests.samples import TICK, at, event


def test_update_takes_effect_at_its_timestamp_and_highest_id_breaks_ties(job):
    updates = [
        (2, "a", "add", at(10)),
        (1, "a", "remove", at(10)),
        (3, "a", "remove", at(40)),
    ] * 2
    updates.append((4, "b", "REMOVE", at(0)))
    archive = [event(time) for time in (10 - TICK, 10, 10, 30, 40 - TICK, 40)] + [
        event(5, "b")
    ]
    blacklist = [("b", None)] * 2
    result = job(
        "blacklist_as_of_alerts",
        event_archive=archive,
        blacklist=blacklist,
        blacklist_updates=updates,
    )
    assert rows(result, "ip", "window_start", "count") == [
        ("a", at(0), 2),
        ("a", at(30), 2),
        ("b", at(0), 1),
    ]


def test_lookback_covers_exactly_the_unlisted_interval_before_a_state_change(job):
    ops = [
        ("add", 10),
        ("add", 15),
        ("remove", 20),
        ("remove", 22),
        ("add", 25),
        ("remove", 25),
        ("add", 30),
    ]
    updates = [
        (update_id, "a", op, at(time)) for update_id, (op, time) in enumerate(ops)
    ]
    updates += [(8, "listed", "add", at(5)), (9, "silent", "add", at(5))]
    archive = [event(time, action="login_ok") for time in (10, 20 - TICK, 20, 20, 30)]
    archive += [event(time) for time in (None, 10 - TICK, 30 - TICK)]
    result = job(
        "new_listing_lookback",
        event_archive=archive,
        blacklist=[("listed", None)],
        blacklist_updates=updates,
    )
    assert rows(result) == [
        ("a", at(10), None, 1, 0, at(10 - TICK), None),
        ("a", at(30), at(20), 3, 2, at(20), at(20)),
        ("silent", at(5), None, 0, 0, None, None),
    ]


def test_ip_matches_longest_prefix_and_smallest_cidr_string_breaks_ties(job):
    ranges = [
        (cidr, None)
        for cidr in ("10.0.0.0/23", "10.0.1.9/24", "10.0.1.10/24", "10.0.2.0/024")
    ]
    archive = [
        event(0, ip)
        for ip in ("9.255.255.255", "10.0.0.0", "10.0.1.255", "10.0.2.0", "10.0.1.01")
    ]
    result = job(
        "blocked_range_hits",
        event_archive=[*archive, event(None, "10.0.0.0")],
        blocked_ranges=ranges * 2,
    )
    assert rows(result) == [
        ("10.0.0.0", "10.0.0.0/23", 2, at(0), at(0)),
        ("10.0.1.255", "10.0.1.10/24", 1, at(0), at(0)),
    ]


def test_ip_is_exclusive_to_feed_only_if_no_other_feed_lists_it(job):
    blacklist = [
        ("both", "x"),
        ("both", None),
        ("own", "x"),
        ("own", "x"),
        ("silent", "x"),
    ]
    archive = [event(0, "both"), event(0, "own"), event(None, "own")]
    verdicts = [("own", False, at(0)), ("both", True, at(0))]
    assert rows(
        job(
            "blacklist_feed_value",
            blacklist=blacklist,
            event_archive=archive,
            ip_verdicts=verdicts,
        )
    ) == [
        (None, 1, 0, 1, 1, 0, 1, 0),
        ("x", 3, 2, 2, 3, 2, 1, 1),
    ]
