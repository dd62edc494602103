"""Pipeline configuration, defined as immutable dataclasses with the project defaults."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields, is_dataclass, replace
from datetime import datetime
from pathlib import Path
from typing import Any

# Horizon in days for risk and the forecast benchmark. Also the default decision horizon.
DECISION_DAYS = 90
DECISION_VALUE_COLUMN = f"clv_expected_{DECISION_DAYS}d"


@dataclass(frozen=True)
class SheetSettings:
    """Sheet names in load order, and read options for sheets supplied as CSV.

    `date_formats` maps a sheet to its Spark datetime pattern; ISO dates are always accepted.
    With `multi_line`, a quoted field may span lines. Each file is then read by one task, and bad quoting is an error.
    """

    names: tuple[str, ...] = ("Year 2009-2010", "Year 2010-2011")
    date_formats: Mapping[str, str] = field(default_factory=dict, hash=False)
    multi_line: bool = False


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules that an invoice line must pass to count as a purchase. All bounds are inclusive."""

    drop_missing_customer_id: bool = True
    exclude_cancellations: bool = True
    deduplicate: bool = True
    min_quantity: int = 1
    max_quantity_outlier: int = 50_000
    min_unit_price: float = 0.001
    max_price_outlier: float = 50_000.0
    first_valid_date: datetime = datetime(2009, 12, 1)
    last_valid_date: datetime = datetime(2011, 12, 31)
    pseudonymise_customers: bool = False

    @property
    def last_period(self) -> int:
        """The maximum difference in calendar months between two valid invoice lines."""
        first = self.first_valid_date
        last = self.last_valid_date
        return 12 * (last.year - first.year) + last.month - first.month

    def require_mergeable(self) -> None:
        """Raise ValueError unless lines cleaned by these rules can be merged with existing data."""
        if self.pseudonymise_customers or not self.deduplicate:
            raise ValueError(
                "merging and streaming need deduplicate = true and pseudonymise_customers = false"
            )


@dataclass(frozen=True)
class Calendar:
    """Cutoff timestamps for the time-based splits. A line exactly on a cutoff belongs to the earlier period."""

    training_cutoff: datetime = datetime(2010, 12, 9)
    validation_end: datetime = datetime(2011, 6, 30)
    monitoring_date: datetime = datetime(2011, 12, 9)

    def __post_init__(self) -> None:
        if not self.training_cutoff < self.validation_end <= self.monitoring_date:
            raise ValueError(
                "dates must be ordered: training_cutoff < validation_end <= monitoring_date"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Settings for model fitting and scoring.

    Penalizers are tried in order until a fit converges. The maximum of `inactivity_days` is the
    purchase gap that makes a customer inactive. With `count_open_gap`, the fit also includes
    gaps still open at the cutoff. Intervals, segments, actions, campaign audiences and
    value drift use the CLV at the `decision_days` horizon.
    """

    purchase_penalizers: tuple[float, ...] = (0.05, 0.1, 0.2, 0.5)
    spend_penalizers: tuple[float, ...] = (0.01, 0.05, 0.1, 0.2)
    inactivity_days: tuple[int, ...] = (30, 60, 90)
    count_open_gap: bool = False
    horizon_days: tuple[int, ...] = (30, 90, 180, 365)
    monthly_discount_rate: float = 0.01
    decision_days: int = DECISION_DAYS
    interval_level: float = 0.80

    def __post_init__(self) -> None:
        if (
            DECISION_DAYS not in self.inactivity_days
            or DECISION_DAYS not in self.horizon_days
        ):
            raise ValueError(
                f"inactivity_days and horizon_days must both include {DECISION_DAYS}"
            )
        if (
            self.decision_days not in self.horizon_days
            or not 0 < self.interval_level < 1
        ):
            raise ValueError(
                "decision_days must be one of horizon_days, and interval_level lie between 0 and 1"
            )

    @property
    def value_column(self) -> str:
        """The name of the CLV column used for decisions."""
        return f"clv_expected_{self.decision_days}d"

    @property
    def interval_pct(self) -> int:
        return round(100 * self.interval_level)

    @property
    def bound_columns(self) -> tuple[str, str]:
        """The column names of the prediction interval's lower and upper bounds."""
        return f"clv_lower_{self.interval_pct}pct", f"clv_upper_{self.interval_pct}pct"

    @property
    def inactive_after_days(self) -> int:
        return max(self.inactivity_days)


@dataclass(frozen=True)
class SegmentRules:
    """CLV percentiles and risk thresholds that define the action segments."""

    low_value_clv_percentile: float = 0.25
    high_value_clv_percentile: float = 0.75
    medium_risk_inactivity_prob: float = 0.35
    high_risk_inactivity_prob: float = 0.60

    def __post_init__(self) -> None:
        if not all(0 <= threshold <= 1 for threshold in asdict(self).values()):
            raise ValueError("segment cut-offs must lie from 0 to 1")


@dataclass(frozen=True)
class MonitoringRules:
    """Segmentation settings at the monitoring date. All customers get `assumed_risk` unless `use_scored_risk` is set."""

    assumed_risk: float = 0.5
    use_scored_risk: bool = False


@dataclass(frozen=True)
class ReportSettings:
    """Reporting settings. `rfm_bands` is the maximum RFM score."""

    rfm_bands: int = 5

    def __post_init__(self) -> None:
        if self.rfm_bands < 2:
            raise ValueError("rfm_bands must be at least 2")


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a pipeline run."""

    cleaning: CleaningRules = CleaningRules()
    calendar: Calendar = Calendar()
    models: ModelSettings = ModelSettings()
    segments: SegmentRules = SegmentRules()
    monitoring: MonitoringRules = MonitoringRules()
    reports: ReportSettings = ReportSettings()
    sheets: SheetSettings = SheetSettings()


def load_settings(path: str) -> Settings:
    """Load a TOML file whose tables override the defaults. Unknown keys raise ValueError."""
    return _apply_overrides(
        Settings(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def as_json(settings: Any) -> str:
    """Serialise a settings dataclass to canonical JSON, so equal settings produce identical strings."""
    return json.dumps(asdict(settings), default=str, sort_keys=True)


def _apply_overrides(default: Any, override: Any) -> Any:
    """Convert `override` to the type of `default`, recursively filling missing fields from `default`."""
    if is_dataclass(default) and isinstance(override, Mapping):
        unknown_keys = sorted(
            set(override) - {field_def.name for field_def in fields(default)}
        )
        if unknown_keys:
            raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
        return replace(
            default,
            **{
                key: _apply_overrides(getattr(default, key), override[key])
                for key in override
            },
        )
    if isinstance(default, datetime):
        return datetime.fromisoformat(str(override))
    if isinstance(default, tuple) and isinstance(override, list):
        return tuple(_apply_overrides(default[0], item) for item in override)
    if type(override) is type(default) or (type(default), type(override)) == (
        float,
        int,
    ):
        return type(default)(override)
    raise ValueError(f"expected a value like {default!r}, got {override!r}")
