"""Protection, planning and exchange jobs against brute force on small rows."""

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortmart.operators.integrity import IntegrityError
from cohortmart.operators.quotas import assign_group_quotas
from cohortmart.plans import calibration, changes, disclosure, erasure, jobs, matching, outcomes, reference_search, rolling
from cohortmart.sources.tables import RAW_TABLES
from reference import duck


def test_group_quotas_are_exact_and_follow_the_draws(spark):
    rng = random.Random(3)
    rows = [(k, "big" if k % 3 else rng.choice(["a", "b", None]), rng.random()) for k in range(3000)] + [(9000, "one", 0.0)]
    df = spark.createDataFrame(rows, "id long, kind string, u double")
    for percent in (0, 1, 25, 100):
        got = assign_group_quotas(df, ["kind"], percent, "u", ["id"], "chosen").collect()
        assert len(got) == len(rows) and sum(r.chosen for r in got) == percent * len(rows) // 100
        for kind in {r.kind for r in got}:
            group = sorted((r for r in got if r.kind == kind), key=lambda r: (r.u, r.id))
            taken = sum(r.chosen for r in group)
            assert [r.chosen for r in group] == [True] * taken + [False] * (len(group) - taken)
            assert abs(taken - len(group) * (percent * len(rows) // 100) / len(rows)) < 1


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_closest_locations_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abö", k=rng.randrange(0, 6))) for _ in range(60)}
    known = [(k, w, rng.choice("xy")) for k, w in enumerate(sorted(words)[::2])]
    asked = [(w, s) for w in sorted(words) + ["Öab ".lower().strip(), "abab" * 4] for s in ("x", "y", None)]
    want = {}
    for city, state in asked:
        near = [(d, k) for k, name, region in known if state in (None, region) and (d := _edits(city, name)) <= 2]
        best = [k for d, k in near if d == min(near)[0]]
        if len(best) == 1:
            want[city, state] = (best[0], min(near)[0])
    found = matching.closest_locations(
        spark.createDataFrame(asked, "city string, state string").distinct(), spark.createDataFrame(known, "location_id long, city string, state string"))
    assert {(r.city, r.state): (r.location_id, r.distance) for r in found.collect()} == want


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_reference_candidates_equal_comparing_all_columns(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    days = [dt.date(2023, 1, 1) + dt.timedelta(k) for k in range(1461)]
    columns = {("dim_date", "date_id"): ("date32[day]", days)}
    first = {"dim_date": "date_id"}
    for name in RAW_TABLES:
        table = pq.read_table(f"{folder}/{name}.parquet")
        first[name] = table.column_names[0]
        columns |= {(name, c): (str(table[c].type), table[c].to_pylist()) for c in table.column_names}
    want = set()
    for parent in first.items():
        held = set(columns[parent][1])
        for child, (kind, values) in columns.items():
            values = [v for v in values if v is not None]
            out = [v for v in values if v not in held]
            if child != parent and kind == columns[parent][0] and values and len(out) * 10 <= len(values):
                want.add((*child, *parent, len(values), len(out), len(set(out)), len(set(values) - set(out))))
    found = jobs.find_reference_candidates_job(spark, folder)
    text = {c for c in want if c[0] == "dim_date" and c[1] != "date_id"}
    assert {tuple(r) for r in found.collect()} == want | text


def test_unmatched_values_of_a_candidate(spark):
    tables = {"a": spark.createDataFrame([(k,) for k in range(20)], "id long"), "b": spark.createDataFrame([("x", k) for k in [*range(1, 20)] * 2 + [77, 77, None]], "name string, a_id long")}
    values = reference_search.column_values(tables)
    found = reference_search.reference_candidates(tables, values)
    assert [tuple(r) for r in found.where("child_table = 'b'").collect()] == [("b", "a_id", "a", "id", 40, 2, 1, 19)]
    assert [(r.value, r.rows) for r in reference_search.unmatched_values(values, found).where("child_table = 'b'").collect()] == [("77", 2)]


def test_erasing_leaves_all_other_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "c")], "user_id long, note string")
    left = erasure.erase_people({"t": rows, "empty": rows.limit(0)}, spark.createDataFrame([(1,), (3,)], "user_id long"), f"{tmp_path}/kept")
    assert sorted(map(str, left["t"].collect())) == sorted(map(str, rows.where("user_id is null or user_id = 2").collect()))
    assert left["empty"].count() == 0


def test_outcomes_to_erase_are_built_from_the_stored_sessions(spark, data_dir, monkeypatch):
    """The sessions are stored once before the erasure, and nothing is staged beside them."""
    build, read = outcomes.build_outcomes, []
    monkeypatch.setattr(outcomes, "build_outcomes", lambda sessions, surveys: read.extend(sessions.inputFiles()) or build(sessions, surveys))
    jobs.erase_inactive_members_job(spark, f"{data_dir}/sf0.001")
    (folder,) = {os.path.dirname(f.removeprefix("file:")) for f in read}
    assert os.path.basename(folder) == "fact_sessions"
    assert sorted(os.listdir(os.path.dirname(folder))) == ["dim_users", "fact_program_outcomes", "fact_sessions"]


def test_changes_lead_from_one_state_to_the_other(spark):
    rng = random.Random(8)
    state = lambda: spark.createDataFrame([(k, rng.choice([None, 1, 2]), rng.choice([None, "x"])) for k in range(60) if rng.random() < 0.7], "id long, n int, s string")
    before, after = state(), state()
    found = changes.table_changes(before, after, ["id"], ["s", "n"])
    old, new = ({r.id: (r.n, r.s) for r in df.collect()} for df in (before, after))
    kind = lambda k: "insert" if k not in old else "delete" if k not in new else "update"
    names = lambda k: ",".join(c for c, a, b in zip("ns", old[k], new[k]) if a != b) if k in old and k in new else None
    assert {r.id: (r.change, r.changed_columns) for r in found.collect()} == {k: (kind(k), names(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {r.id: (r.n, r.s) for r in changes.apply_changes(before, found, ["id"], ["n", "s"]).collect()} == new


def test_estimated_share_is_the_most_likely_and_recovers_the_truth():
    rng = random.Random(2)
    for condition, truth in ((1, 0.6), (2, 0.67), (3, 0.0), (3, 1.0)):
        likely, other = calibration.RELIEF_SESSIONS[condition]
        seen = Counter()
        for _ in range(20_000):
            last = rng.randrange(2, 17)
            due = rng.choice(likely) if rng.random() < truth else rng.choice(other) if other else 99
            seen[calibration.relief_chances(condition, last, due if due <= last else None)] += 1
        assert all(a or b for a, b in seen)
        assert abs(calibration.most_likely_share([(a, b, n) for (a, b), n in seen.items()]) - truth) < 0.02
    assert calibration.most_likely_share([(1.0, 1.0, 5)]) is None and calibration.most_likely_share([]) is None


def test_calibration_counts_impossible_users_and_leaves_unknown_values_out(spark):
    users = spark.createDataFrame([(1, 2), (2, 2), (3, 1), (4, None)], "user_id long, condition_id long")
    rows = [(1, 16, False, 5), (2, 3, True, None), (2, 6, True, 2), (3, 2, False, None), (4, 16, True, 7)]
    found = calibration.calibrate_generator(users, spark.createDataFrame(rows, "user_id long, session_number int, pain_relief boolean, pgic_score int"))
    assert [tuple(r) for r in found.orderBy("condition_id").collect()] == [(1, 1, 0.0, None, None, 0), (2, 2, 0.5, 0.5, None, 2), (3, 0, None, None, None, 0)]


def _gives_away(counts, hidden, rows, columns):
    """Small hidden counts that have one value only in all fillings at most one away from the truth."""
    total, cells = disclosure.TOTAL, sorted(hidden, key=str)
    other = set()
    for step in itertools.product((-1, 0, 1), repeat=len(cells)):
        new = counts | {c: counts[c] + d for c, d in zip(cells, step)}
        if all(new[c] > 0 for c in cells) and all(sum(new[r, c] for c in columns) == new[r, total] for r in [*rows, total]) and all(
            sum(new[r, c] for r in rows) == new[total, c] for c in [*columns, total]):
            other |= {c for c, d in zip(cells, step) if d}
    return {c for c in cells if counts[c] < disclosure.LEAST} - other


def test_hidden_counts_are_safe_and_no_more_than_needed():
    rng, total = random.Random(6), disclosure.TOTAL
    for _ in range(40):
        rows, columns = range(rng.choice([1, 2, 3])), range(2)
        counts = {(r, c): rng.choice([0, 1, 3, 7, 20, 50]) for r in rows for c in columns}
        counts |= {(r, total): sum(counts[r, c] for c in columns) for r in rows}
        counts |= {(total, c): sum(counts[r, c] for r in rows) for c in [*columns, total]}
        hidden = disclosure.hidden_cells(counts)
        assert {c for c, n in counts.items() if 0 < n < disclosure.LEAST} <= hidden and not any(counts[c] == 0 for c in hidden)
        if len(hidden) > 9:
            continue
        assert not _gives_away(counts, hidden, rows, columns)
        for cell in (c for c in hidden if counts[c] >= disclosure.LEAST):
            assert _gives_away(counts, hidden - {cell}, rows, columns)


def test_published_counts_cover_every_pair_and_total(spark):
    rows = [("A", 1)] * 9 + [("A", 2)] * 2 + [("B", 1)] * 30 + [("B", 2)] * 40 + [(None, 2)] * 8
    found = {(r.state, r.condition_id, r.all_states, r.all_conditions): r.users for r in disclosure.publishable_counts(spark.createDataFrame(rows, "state string, condition_id long")).collect()}
    assert len(found) == 4 * 3 and found["A", 2, False, False] is None and found[None, 1, False, False] == 0 and found[None, None, True, True] == 89


def test_rolling_activity_is_within_its_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = {}
    seen = duck(folder).execute("SELECT DISTINCT session_date, user_id FROM therapy_sessions WHERE user_id IS NOT NULL AND session_date IS NOT NULL").fetchall()
    sessions = spark.createDataFrame(seen, "date_id date, user_id long")
    by_day = {}
    for day, user in seen:
        by_day.setdefault(day, set()).add(user)
    days = spark.createDataFrame([(dt.date(2023, 1, 1) + dt.timedelta(k),) for k in range(0, 1461, 13)], "date_id date")
    for r in rolling.active_members(rolling.daily_summaries(sessions), days, (1, 5, 91, 300)).collect():
        exact = len(set().union(*[by_day.get(r.date_id - dt.timedelta(k), set()) for k in range(r.span_days)]))
        assert abs(r.active_members - exact) <= 0.05 * exact


def test_forecast_beats_repeating_the_last_week(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    weeks = jobs.forecast_remaining_sessions_job(spark, folder).groupBy("week").agg(F.sum("expected_sessions").alias("e"), F.sum("actual_sessions").alias("a")).collect()
    known = jobs.ingest.clean_sessions(spark.read.parquet(f"{folder}/therapy_sessions.parquet").where("recorded_at < '2026-01-01'"), spark.read.parquet(f"{folder}/members.parquet"))
    last = known.where("date_id between '2025-12-25' and '2025-12-31'").count()
    assert len(weeks) == 6 and sum(abs(w.e - w.a) for w in weeks) <= 0.25 * sum(abs(last - w.a) for w in weeks)


def test_published_changes_are_checked(spark, data_dir, monkeypatch):
    monkeypatch.setattr(jobs.changes, "apply_changes", lambda before, found, keys, columns: before)
    with pytest.raises(IntegrityError):
        jobs.publish_warehouse_changes_job(spark, f"{data_dir}/sf0.001")
