"""Whether using a resource goes with success among comparable students."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyscope.functions.codebooks import success_label
from studyscope.operators.cleaning import CLEAN_TABLES_SQL
from studyscope.operators.features import ORDINALS, RUN
from studyscope.sources.sinks import stored

ENROLMENT = [*RUN, "id_student"]
SITE_GROUPS = 8
SUMS = {"n_users": "bigint", "n_matched": "bigint", "users_good": "bigint", "peers_good": "double"}


def matched_users(users: pd.DataFrame, everyone: pd.DataFrame) -> pd.DataFrame:
    """Users and their peers by resource, among the enrolments of one run and background.

    ``everyone`` counts the enrolments at each number of clicks. Where all enrolments at a number have used the resource,
    the peers are looked for beyond it; such numbers in a row are passed in one step.
    """
    everyone = everyone.sort_values("clicks")
    clicks, n, good = (everyone[c].to_numpy() for c in ("clicks", "n", "good"))
    site, sites = pd.factorize(users["id_site"])
    label, elsewhere = users["label"].to_numpy(), (users["clicks"] - users["on_site"]).to_numpy()
    row = site * (len(clicks) + 2) + 1  # each resource has its own row of places, with a free one at both ends
    used, inverse, n_used = np.unique(row + np.searchsorted(clicks, users["clicks"]), return_inverse=True, return_counts=True)
    good_used = np.bincount(inverse, label)
    full = n_used == n[used % (len(clicks) + 2) - 1]
    shut = used[full]
    begins = np.diff(shut, prepend=-2) > 1
    stretch = begins.cumsum() - 1
    first, last = shut[begins], shut[np.append(begins[1:], True)[: len(shut)]]

    def open_place(place: np.ndarray, ends: np.ndarray, step: int) -> np.ndarray:
        if not len(shut):
            return place
        at = np.minimum(np.searchsorted(shut, place), len(shut) - 1)
        return np.where(shut[at] == place, ends[stretch[at]] + step, place)

    def others(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distance, number and successes of the enrolments at a place that didn't use the resource."""
        i, at = place - row, np.minimum(np.searchsorted(used, place), len(used) - 1)
        inside, also = (i >= 0) & (i < len(clicks)), used[at] == place
        i = np.clip(i, 0, len(clicks) - 1)
        return (np.where(inside, np.abs(clicks[i] - elsewhere), np.inf), np.where(inside, n[i] - also * n_used[at], 0),
                np.where(inside, good[i] - also * good_used[at], 0))

    below = open_place(row + np.searchsorted(clicks, elsewhere, "right") - 1, first, -1)
    above = open_place(row + np.searchsorted(clicks, elsewhere), last, 1)
    (down, n_below, good_below), (up, n_above, good_above) = others(below), others(above)
    use_below, use_above = down <= up, (up <= down) & (above != below)
    peers = use_below * n_below + use_above * n_above
    success = (use_below * good_below + use_above * good_above) / np.maximum(peers, 1)
    matched = peers > 0
    return pd.DataFrame({"id_site": sites, "n_users": np.bincount(site), "n_matched": np.bincount(site, matched).astype(int),
                         "users_good": np.bincount(site, matched * label).astype(int), "peers_good": np.bincount(site, success)})


def resource_effect_among_peers(student_info: DataFrame, click_rows: DataFrame) -> DataFrame:
    """Success of each resource's users against that of equally active students who didn't use it.

    The peers of a user are the enrolments of the same run and background without a click on the resource whose total
    clicks are nearest to the user's clicks elsewhere, all of them if several are equally near.

    Enrolments are counted by background and total clicks. Those counts meet the users of a run's resources, background by
    background, in a few groups of resources: no user is paired with all others, and no resource with all enrolments.
    """
    by_site = click_rows.groupBy(*ENROLMENT, "id_site").agg(F.sum("sum_click").alias("on_site"))
    by_site = stored(by_site, "clicks-by-resource")
    totals = by_site.groupBy(*ENROLMENT).agg(F.sum("on_site").alias("clicks"))
    traits = [F.coalesce(c, F.lit(-1)).alias(c) for c in ORDINALS]
    enrolled = student_info.select(*ENROLMENT, *traits, success_label("final_result_ordinal").alias("label")).join(
        totals, ENROLMENT, "left").na.fill(0, ["clicks"])
    group = [*RUN, *ORDINALS, "site_group"]
    everyone = enrolled.groupBy(*RUN, *ORDINALS, "clicks").agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    everyone = everyone.toDF(*everyone.columns)  # columns of its own, as it meets the users below
    everyone = everyone.withColumn("site_group", F.explode(F.array(*map(F.lit, range(SITE_GROUPS)))))
    users = by_site.join(enrolled, ENROLMENT).withColumn("site_group", F.pmod("id_site", F.lit(SITE_GROUPS)).cast("int"))

    def matched(key: tuple, of: pd.DataFrame, all_of: pd.DataFrame) -> pd.DataFrame:
        found = matched_users(of, all_of) if len(of) else pd.DataFrame(columns=["id_site", *SUMS])
        return found.assign(code_module=key[0], code_presentation=key[1])

    schema = "code_module string, code_presentation string, id_site bigint, " + ", ".join(f"{k} {v}" for k, v in SUMS.items())
    sums = users.groupBy(*group).cogroup(everyone.groupBy(*group)).applyInPandas(matched, schema).groupBy(*RUN, "id_site").agg(
        *[F.sum(c).alias(c) for c in SUMS])
    return sums.select(
        *RUN, "id_site", "n_users", "n_matched", F.try_divide("users_good", "n_matched").alias("success_users"),
        F.try_divide("peers_good", "n_matched").alias("success_peers"),
    ).withColumn("effect", F.col("success_users") - F.col("success_peers"))


# Reference SQL (DuckDB) over the raw tables, used by the tests: every user is compared with every enrolment.
RESOURCE_EFFECT_AMONG_PEERS_SQL = CLEAN_TABLES_SQL + """,
by_site AS (
  SELECT code_module, code_presentation, id_student, id_site, sum(sum_click) AS on_site FROM click_rows GROUP BY ALL),
enrolled AS (
  SELECT row_number() OVER () AS row, si.code_module, si.code_presentation, si.id_student, coalesce(c.total_clicks, 0) AS clicks,
         CASE WHEN final_result_ordinal >= 2 THEN 1 ELSE 0 END AS label,
         [coalesce(gender_ordinal, -1), coalesce(education_ordinal, -1), coalesce(age_ordinal, -1), coalesce(disability_ordinal, -1)] AS traits
  FROM student_info si LEFT JOIN run_clicks c USING (code_module, code_presentation, id_student)),
users AS (SELECT e.*, id_site, clicks - on_site AS elsewhere FROM enrolled e JOIN by_site USING (code_module, code_presentation, id_student)),
pairs AS (
  SELECT u.row, u.id_site, p.label, rank() OVER (PARTITION BY u.row, u.id_site ORDER BY abs(p.clicks - u.elsewhere)) AS place
  FROM users u JOIN enrolled p ON p.code_module = u.code_module AND p.code_presentation = u.code_presentation AND p.traits = u.traits
  WHERE NOT EXISTS (SELECT 1 FROM by_site s WHERE s.code_module = p.code_module AND s.code_presentation = p.code_presentation
                    AND s.id_student = p.id_student AND s.id_site = u.id_site)),
peers AS (SELECT row, id_site, avg(label) AS success FROM pairs WHERE place = 1 GROUP BY ALL)
SELECT code_module, code_presentation, u.id_site, count(*) AS n_users, count(success) AS n_matched,
       avg(label) FILTER (success IS NOT NULL) AS success_users, avg(success) AS success_peers,
       avg(label) FILTER (success IS NOT NULL) - avg(success) AS effect
FROM users u LEFT JOIN peers USING (row, id_site) GROUP BY ALL
"""
