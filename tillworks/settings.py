"""Business defaults and configurable pipeline settings."""

from dataclasses import dataclass

SEED = 42
CLUSTER_STARTS = 10
CHURN_DAYS = 90
HORIZON_DAYS = 90
LEAD_TIME_DAYS = 7
SERVICE_LEVEL = 0.95
TIME_FORMATS = ("yyyy-MM-dd HH:mm[:ss]",)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for the gradient-boosted churn classifier."""

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    column_sampling: float = 0.8
    seed: int = SEED


@dataclass(frozen=True)
class Settings:
    """Configuration for an end-to-end pipeline run, validated before any step starts.

    Cleaning parses each timestamp with the first matching entry in ``time_formats``. With ``keep_fitted``, historical
    rows in the forecast table include one-day-ahead predictions, which tracking uses to measure the model's error.
    """

    churn_days: int = CHURN_DAYS
    horizon_days: int = HORIZON_DAYS
    lead_time_days: int = LEAD_TIME_DAYS
    service_level: float = SERVICE_LEVEL
    boosting: BoostingParams = BoostingParams()
    time_formats: tuple[str, ...] = TIME_FORMATS
    keep_fitted: bool = False
    cluster_starts: int = CLUSTER_STARTS

    def __post_init__(self) -> None:
        for name in ("churn_days", "horizon_days", "lead_time_days", "cluster_starts"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, got {getattr(self, name)}"
                )
        if not 0 < self.service_level < 1:
            raise ValueError(
                f"service_level must lie strictly between 0 and 1, got {self.service_level}"
            )
        if not self.time_formats:
            raise ValueError("time_formats must name at least one format")


def require_between(name: str, value: int, min_value: int, max_value: int) -> None:
    """Raise ``ValueError`` if a request argument is outside the inclusive range."""
    if not min_value <= value <= max_value:
        raise ValueError(
            f"{name} must be between {min_value} and {max_value}, got {value}"
        )
