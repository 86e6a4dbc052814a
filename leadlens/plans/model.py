"""The lead model of one run: staged sources, profiles, scores and activatable leads.

A :class:`LeadModel` holds lazily built DataFrames for one set of sources and one
:class:`~leadlens.config.ScoringConfig`. Each stage is built once per model, so jobs that need
several outputs of the same run (the batch, the report document) share the same scored table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadlens.config import ScoringConfig
from leadlens.operators import activation, profiles, rollups, staging
from leadlens.sources.tables import load_sources


class LeadModel:
    def __init__(self, sources: dict, cfg: ScoringConfig | None = None, season: str | None = None, keyed_only: bool = False):
        self.sources = sources
        self.cfg = cfg or ScoringConfig()
        self.season = season
        self.keyed_only = keyed_only

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, cfg: ScoringConfig | None = None, fmt: str | None = None, **kw) -> "LeadModel":
        return cls(load_sources(spark, source_dir, fmt=fmt), cfg, **kw)

    @cached_property
    def people(self) -> DataFrame:
        return staging.stage_people(self.sources["people"])

    @cached_property
    def lookup(self) -> DataFrame:
        s = self.sources
        return staging.dimension_lookup(s["dim_level"], s["dim_profile"], s["dim_domain"], s["dim_track"])

    @cached_property
    def accounts(self) -> DataFrame:
        return staging.decode_dimensions(self.people, self.lookup)

    @cached_property
    def registrations(self) -> DataFrame:
        return staging.stage_registrations(self.sources["registrations"], self.season, self.keyed_only)

    @cached_property
    def messages(self) -> DataFrame:
        return staging.stage_messages(self.sources["messages"], self.season, self.keyed_only)

    @cached_property
    def sessions(self) -> DataFrame:
        return staging.stage_sessions(self.sources["sessions"], self.keyed_only)

    @cached_property
    def campaigns(self) -> DataFrame:
        return staging.stage_campaigns(self.sources["campaigns"], self.season)

    @cached_property
    def registration_rollup(self) -> DataFrame:
        return rollups.registration_rollup(self.registrations)

    @cached_property
    def message_rollup(self) -> DataFrame:
        return rollups.message_rollup(self.messages)

    @cached_property
    def session_rollup(self) -> DataFrame:
        return rollups.session_rollup(self.sessions)

    @cached_property
    def profiles(self) -> DataFrame:
        return profiles.build_profiles(self.registration_rollup, self.accounts, self.message_rollup, self.session_rollup)

    @cached_property
    def scored(self) -> DataFrame:
        return activation.score_profiles(self.profiles, self.cfg)

    @cached_property
    def activation(self) -> DataFrame:
        return activation.activate_leads(self.scored, self.cfg)
