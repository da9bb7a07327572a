"""Lazy access to the raw and clean tables of one input folder.

Nothing is read until a DataFrame is used; each accessor returns the same logical plan every time, so
Catalyst sees one scan per table and prunes columns per query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from studyscope.operators import cleaning, features
from studyscope.session import shared_folder
from studyscope.sources.raw import files_state, raw_path, read_raw
from studyscope.sources.sinks import is_published, publish_table, read_table


class Tables:
    """Raw tables of ``data_dir`` and the clean tables and features derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.data_dir, name)
        return self._raw[name]

    def clean(self, table: str, strict: bool = True) -> DataFrame:
        """The clean table as its loader produces it (clicks consolidated).

        ``strict=False`` turns readable integers outside the int range into nulls instead of failing,
        for checks that must count them before anything is loaded.
        """
        return cleaning.CLEANERS[table](self.raw(f"{table}_raw"), strict=strict)

    def click_rows(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Cleaned click rows before consolidation."""
        return cleaning.clean_click_rows(self.raw("student_vle_raw"), keep, check_dropped=False)

    @cached_property
    def courses(self) -> DataFrame:
        return self.clean("courses")

    @cached_property
    def vle(self) -> DataFrame:
        return self.clean("vle")

    @cached_property
    def student_info(self) -> DataFrame:
        return self.clean("student_info")

    @cached_property
    def student_registration(self) -> DataFrame:
        return self.clean("student_registration")

    @cached_property
    def assessments(self) -> DataFrame:
        return self.clean("assessments")

    @cached_property
    def student_assessment(self) -> DataFrame:
        return self.clean("student_assessment")

    @cached_property
    def student_vle(self) -> DataFrame:
        return self.clean("student_vle")

    def features(self, keep_run: bool = False) -> DataFrame:
        """The per-enrolment feature table, built once for all jobs and kept until the raw files change.

        Sums over the consolidated click table equal sums over the cleaned click rows, so the measures
        read the cleaned rows directly and skip the consolidation shuffle.
        """
        sources = [raw_path(self.data_dir, f"{t}_raw") for t in ("student_info", "student_vle", "student_assessment")]
        folder = f"{shared_folder(self.spark)}/features/{files_state(self.spark, sources)}"
        if not is_published(self.spark, folder):
            publish_table(features.student_features(self.student_info, self.click_rows(), self.student_assessment, True), folder)
        df = read_table(self.spark, folder)
        return df if keep_run else df.drop(*features.RUN)

    def course_features(self) -> DataFrame:
        """Per-enrolment features counted within the enrolment's own run."""
        return features.course_grain_features(
            self.student_info, self.click_rows(), self.student_assessment, self.assessments
        )
