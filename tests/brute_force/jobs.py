"""Expected rows for the jobs that process the scheduler's job table."""

from collections import Counter
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean, median

from tests.brute_force.feeds import (
    DIR_COLUMNS,
    JOB_FIELDS,
    get_current_state,
    distinct,
    partition_values,
    group_by,
    group_changes_by_key,
    hour_of,
    job_row,
    to_epoch_millis,
    select_fields,
    get_text,
    utc,
)


def dump(t, name):
    return {
        row["id"]: select_fields(row, JOB_FIELDS) for row in t.rows(f"job_dump_{name}")
    }


def _distinct_histories(t):
    return group_changes_by_key(distinct(t.changes("job_feed")))


def capture_dump_changes(t):
    old = dump(t, "old")
    new = dump(t, "new")
    null_row = (None,) * 10
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            op = "c" if key not in old else "d" if key not in new else "u"
            yield key, op, *old.get(key, null_row)[1:], *new.get(key, null_row)[1:]


def capture_and_land_jobs(t):
    old, new = dump(t, "old"), dump(t, "new")
    for key, *values in [
        *old.values(),
        *(row for row in new.values() if old.get(row[0]) != row),
    ]:
        yield key if -(2**31) <= key < 2**31 else None, *values, *partition_values(
            values[3]
        )
    yield from [(None,) * 14] * (2 * len(old.keys() - new.keys()))


def job_current_state(t):
    return [
        (*job_row(c.after), c.op, c.commit)
        for c in get_current_state(t.changes("job_feed")).values()
    ]


def stream_upsert_jobs(t):
    return [
        (*job_row(c.after), *c.position)
        for c in get_current_state(t.changes("job_feed")).values()
    ]


def jobs_as_of_time(t):
    committed = [c for c in t.changes("job_feed") if c.commit <= utc(2025, 1, 2, 2, 30)]
    return [
        (*job_row(c.after), c.commit) for c in get_current_state(committed).values()
    ]


def merge_changes_into_dump(t):
    replica = {key: (*row, "dump") for key, row in dump(t, "old").items()}
    for c in t.changes("job_feed"):
        if c.commit >= utc(2024, 12, 31, 3, 30) and c.field("id") is not None:
            replica[c.field("id")] = (
                None if c.op == "d" else (*job_row(c.after), "feed")
            )
    return filter(None, replica.values())


def reconcile_feed_with_dump(t):
    replica = get_current_state(
        [c for c in t.changes("job_feed") if c.commit < utc(2025, 1, 3, 3, 30)]
    )
    source = dump(t, "new")
    for key in source.keys() - replica.keys():
        yield key, "missing", None, None
    for key, c in replica.items():
        if key not in source:
            yield key, "extra", None, c.commit
        elif mismatched_columns := [
            n for n, a, b in zip(JOB_FIELDS, job_row(c.after), source[key]) if a != b
        ]:
            yield key, "different", ",".join(mismatched_columns), c.commit


def _stays(history, *columns):
    """Group consecutive changes with equal values in ``columns``, using None for deletes."""
    runs = groupby(
        history,
        lambda c: None if c.op == "d" else [c.field(n, "text") for n in columns],
    )
    return [(value, list(run)) for value, run in runs]


def job_state_history(t):
    for key, history in _distinct_histories(t).items():
        version = 0
        for (value, run), next_group in pairwise(
            [*_stays(history, "state", "hostname"), None]
        ):
            if value is not None:
                version += 1
                end = next_group and (
                    next_group[1][0].commit,
                    "change" if next_group[0] else "delete",
                )
                yield key, version, *value, run[0].commit, *(end or (None, None)), len(
                    run
                )


def job_state_transitions(t):
    transitions = [
        (
            *from_state,
            *to_state,
            key,
            to_epoch_millis(next_run[0].commit) - to_epoch_millis(run[0].commit),
        )
        for key, history in _distinct_histories(t).items()
        for (from_state, run), (to_state, next_run) in pairwise(
            _stays(history, "state")
        )
        if from_state and to_state
    ]
    for states, rows in group_by(
        transitions, lambda transition: transition[:2]
    ).items():
        durations_ms = [transition[3] for transition in rows]
        yield *states, len(rows), len({transition[2] for transition in rows}), fmean(
            durations_ms
        ), max(durations_ms)


def net_changes_per_day(t):
    for history in _distinct_histories(t).values():
        for day, changes in group_by(history, lambda c: c.commit.date()).items():
            existed = changes[0].op in "ud"
            exists = changes[-1].op != "d"
            if existed or exists:
                op = "u" if existed and exists else "c" if exists else "d"
                yield day, *job_row(changes[-1].image), op, len(changes)


def broken_change_chains(t):
    for key, history in _distinct_histories(t).items():
        for prior, c in pairwise([None, *history]):
            row_exists = prior is not None and prior.op != "d"
            violation = None
            if c.op == "c" and row_exists:
                violation = "row_exists"
            elif c.op in "ud" and not row_exists:
                violation = "no_prior_row"
            elif c.op in "ud":
                if any(
                    get_text(c.before, n) != get_text(prior.after, n)
                    for n in JOB_FIELDS
                ):
                    violation = "before_mismatch"
            if violation:
                yield *c.place, key, c.op, violation, c.commit, prior and prior.commit


def purge_deleted_jobs(t):
    changes = t.changes("job_feed")
    deleted_ids = (
        group_changes_by_key(changes).keys() - get_current_state(changes).keys()
    )
    stored_rows = [job_row(c.after) for c in changes if c.op != "d"]
    for hour, rows in group_by(stored_rows, lambda row: hour_of(row[4])).items():
        purged_count = sum(row[0] in deleted_ids for row in rows)
        yield hour, len(rows), purged_count, len(rows) - purged_count


def late_folder_writes(t):
    by_hour = group_changes_by_key(
        t.records("job_feed"), lambda r: hour_of(job_row(r.after)[4])
    )
    for hour, records in by_hour.items():
        times = [r.time for r in records]
        late_counts = (
            sum(time >= hour + timedelta(hours=n) for time in times) for n in (1, 25)
        )
        yield hour, len(times), *late_counts, len(set(map(hour_of, times))), min(
            times
        ), max(times)


def refile_landed_rows(t):
    rows = t.rows("job_archive")
    partition_sizes = Counter(partition_values(row["start_date"]) for row in rows)
    move_counts = Counter(
        (select_fields(row, DIR_COLUMNS), partition_values(row["start_date"]))
        for row in rows
    )
    return [
        (*old, *new, count, partition_sizes[new])
        for (old, new), count in move_counts.items()
        if old != new
    ]


def read_landed_hours(t):
    selected_partitions = {
        partition_values(utc(2024, 12, 22, 18) + timedelta(hours=n)) for n in range(18)
    }
    rows = (
        row
        for row in t.rows("job_archive")
        if select_fields(row, DIR_COLUMNS) in selected_partitions
    )
    return [select_fields(row, JOB_FIELDS + DIR_COLUMNS) for row in rows]


def latest_landed_versions(t):
    sort_columns = (
        "latest_heartbeat",
        "end_date",
        "state",
        "dag_id",
        "job_type",
        "start_date",
    )
    sort_columns += ("executor_class", "hostname", "unixname")
    for rows in group_changes_by_key(
        t.rows("job_archive"), lambda row: row["id"]
    ).values():
        latest = max(
            rows,
            key=lambda row: [
                (row[name] is not None, row[name]) for name in sort_columns
            ],
        )
        yield *select_fields(latest, JOB_FIELDS), len(rows), len(
            {select_fields(row, JOB_FIELDS) for row in rows}
        )


def job_run_statistics(t):
    jobs = [job_row(c.after) for c in get_current_state(t.changes("job_feed")).values()]
    for key, rows in group_by(
        jobs, lambda row: (row[1], row[4] and row[4].date())
    ).items():
        states = [row[2] for row in rows]
        durations = [
            (row[5] - row[4]).total_seconds() for row in rows if row[4] and row[5]
        ]
        valid_durations = [duration for duration in durations if duration >= 0]
        duration_stats = (
            (fmean(valid_durations), median(valid_durations), max(valid_durations))
            if valid_durations
            else (None,) * 3
        )
        unfinished_count = sum(row[5] is None for row in rows)
        counts = (
            len(rows),
            states.count("success"),
            states.count("failed"),
            unfinished_count,
        )
        yield *key, *counts, *duration_stats


def host_peak_concurrency(t):
    intervals_by_host = {}
    for key, rows in group_by(
        t.rows("job_archive"), lambda r: (r["id"], r["hostname"])
    ).items():
        starts = [row["start_date"] for row in rows if row["start_date"]]
        ends = [
            row[n] for row in rows for n in ("end_date", "latest_heartbeat") if row[n]
        ]
        if None not in key and starts and ends and min(starts) < max(ends):
            intervals_by_host.setdefault(key[1], []).append((min(starts), max(ends)))
    for host, intervals in intervals_by_host.items():
        boundaries = sorted({ts for interval in intervals for ts in interval})
        concurrency = {
            ts: sum(start <= ts < end for start, end in intervals) for ts in boundaries
        }
        peak_time = max(boundaries, key=concurrency.get)
        busy_time = sum(
            (b - a for a, b in pairwise(boundaries) if concurrency[a]), timedelta()
        )
        yield host, len(intervals), concurrency[
            peak_time
        ], peak_time, busy_time // timedelta(microseconds=1)


def stream_failure_windows(t):
    windows = {}
    for c in distinct(t.changes("job_feed")):
        state = c.field("state", "text")
        if (
            c.op == "u"
            and state in ("success", "failed")
            and state != get_text(c.before, "state")
        ):
            for slide_offset in range(4):
                start = hour_of(c.commit) + timedelta(
                    minutes=15 * (c.commit.minute // 15 - slide_offset)
                )
                windows.setdefault((c.field("hostname", "text"), start), []).append(
                    state
                )
    for key, states in windows.items():
        if failed_count := states.count("failed"):
            yield *key, len(states), failed_count, failed_count / len(states)


def stream_heartbeat_sessions(t):
    for key, history in group_changes_by_key(
        c for c in t.changes("job_feed") if c.op != "d"
    ).items():
        by_heartbeat = group_changes_by_key(
            history, lambda c: c.field("latest_heartbeat", "iso_time")
        )
        sessions = []
        for heartbeat in sorted(by_heartbeat):
            if not sessions or heartbeat - sessions[-1][-1] > timedelta(seconds=300):
                sessions.append([])
            sessions[-1].append(heartbeat)
        for session in sessions:
            has_end_date = any(
                c.field("end_date", "iso_time")
                for heartbeat in session
                for c in by_heartbeat[heartbeat]
            )
            yield key, session[0], session[-1], len(session), has_end_date
