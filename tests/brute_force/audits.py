"""Expected rows for the delivery audit jobs."""

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import groupby, pairwise
from statistics import fmean

from tests.brute_force.feeds import (
    distinct,
    group_by,
    hour_of,
    to_epoch_millis,
    get_text,
)

CHANGE_FEEDS = ("job_feed", "shop_feed")


def _group_by_partition(records):
    return group_by(
        sorted(records, key=lambda r: r.offset), lambda r: (r.topic, r.partition)
    )


def topic_summary(t):
    for key, records in _group_by_partition(
        t.records(*CHANGE_FEEDS, "txn_feed", "ddl_feed")
    ).items():
        values, times = [r.value for r in records], [r.time for r in records]
        counts = (len(records), values.count(None), sum(r.key is None for r in records))
        ranges = (records[0].offset, records[-1].offset, min(times), max(times))
        yield *key, *counts, *ranges, sum(len(value or b"") for value in values)


def replay_topic(t):
    orders = (r for r in t.records("shop_feed") if r.topic == "hub.shop.orders")
    for records in _group_by_partition(orders).values():
        for row_number, r in enumerate(records, start=1):
            yield *r.place, row_number, r.time, r.key_text, r.value_text


def offset_gaps(t):
    for key, records in _group_by_partition(
        t.records(*CHANGE_FEEDS, "txn_feed")
    ).items():
        for a, b in pairwise(r.offset for r in records):
            if b - a > 1:
                yield *key, a + 1, b - 1, b - a - 1


def delivery_order_report(t):
    for feed in CHANGE_FEEDS:
        first_deliveries = set(distinct(t.changes(feed)))
        for key, changes in _group_by_partition(t.changes(feed)).items():
            late_count = stale_count = 0
            max_position = changes[0].position
            for i, c in enumerate(changes):
                if c in first_deliveries and max_position > c.position:
                    late_count += 1
                    newer_change_keys = (
                        prior.key
                        for prior in changes[:i]
                        if prior.position > c.position
                    )
                    stale_count += c.key is not None and c.key in newer_change_keys
                max_position = max(max_position, c.position)
            yield feed, *key, len(changes), sum(
                c not in first_deliveries for c in changes
            ), late_count, stale_count


def captured_transaction_ranges(t):
    txn_numbers_by_server = {}
    for c in t.changes(*CHANGE_FEEDS):
        if gtid_match := re.fullmatch(
            r"([^:]+):([0-9]{1,18})", get_text(c.source, "gtid") or ""
        ):
            txn_numbers_by_server.setdefault(gtid_match[1], set()).add(
                int(gtid_match[2])
            )
    for server, txn_numbers in txn_numbers_by_server.items():
        previous_end = None
        for _, pairs in groupby(
            enumerate(sorted(txn_numbers)), lambda pair: pair[1] - pair[0]
        ):
            run = [number for _, number in pairs]
            gap_size = None if previous_end is None else run[0] - previous_end - 1
            yield server, run[0], run[-1], len(run), gap_size
            previous_end = run[-1]


def lag_of(change):
    return to_epoch_millis(change.time) - to_epoch_millis(change.commit)


def capture_lag_by_hour(t):
    log_changes = [
        c for feed in CHANGE_FEEDS for c in distinct(t.changes(feed)) if c.op != "r"
    ]
    for key, changes in group_by(
        log_changes, lambda c: (c.topic, hour_of(c.commit))
    ).items():
        lags = sorted(map(lag_of, changes))
        ranks = (
            math.ceil(Fraction(percentile * len(lags), 100))
            for percentile in (50, 95, 99)
        )
        yield *key, len(lags), *(lags[rank - 1] for rank in ranks), lags[-1], fmean(
            lags
        )


def compaction_hazards(t):
    by_key = group_by(t.records(*CHANGE_FEEDS), lambda r: (r.topic, r.partition, r.key))
    for (topic, _, key), records in by_key.items():
        changes = [r for r in records if r.is_change]
        if key is None or not changes:
            continue
        retained = max(records, key=lambda r: r.offset)
        latest_change = max(changes, key=lambda c: (c.position, c.offset))
        in_compacted = retained.is_change and retained.op != "d"
        in_source = latest_change.op != "d"
        if in_compacted != in_source:
            yield topic, *retained.place, retained.key_text, (
                "revived_row" if in_compacted else "lost_row"
            )
        elif in_source and retained.position != latest_change.position:
            yield topic, *retained.place, retained.key_text, "stale_row"


def normalize_statement(statement):
    statement = re.sub(r"'([^']|'')*'", "?", statement)
    statement = re.sub(
        r"([A-Za-z_]?)[0-9]+", lambda match: match[0] if match[1] else "?", statement
    )
    statement = re.sub(r"[ \t\r\n]+", " ", statement).strip(" ")
    return re.sub("[A-Z]", lambda match: match[0].lower(), statement)


def statement_shapes(t):
    changes = distinct(t.changes("shop_feed"))
    with_query = [c for c in changes if get_text(c.source, "query") is not None]
    by_fingerprint = group_by(
        with_query,
        lambda c: (c.topic, normalize_statement(get_text(c.source, "query"))),
    )
    for key, row_changes in by_fingerprint.items():
        rows_per_statement = Counter(c.position[:2] for c in row_changes)
        yield *key, len(rows_per_statement), len(row_changes), max(
            rows_per_statement.values()
        )
