"""Rule-based churn scoring: sum weighted risk signals and assign a risk tier."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.bank import Bank
from holdfast.operators.features import FEATURES, WINDOW, customer_features
from holdfast.operators.relational import splittable_join

# Weights are integer points to avoid floating-point errors at tier boundaries.
MAX_POINTS = 100

IS_HIGH = "risk_class = 'HIGH'"

PREDICTION_COLUMNS = (
    "customer_id",
    "full_name",
    "segment",
    "email",
    "churn_score",
    "risk_class",
    "computed_at",
)


@dataclass(frozen=True)
class Signal:
    """Adds ``points`` when a feature is strictly above (``>``) or below (``<``) a threshold."""

    name: str
    feature: str
    comparison: str
    threshold: float
    points: int

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"signal {self.name!r}: the name must be usable as a column name"
            )
        if self.feature not in FEATURES:
            raise ValueError(
                f"signal {self.name}: choose a feature from {', '.join(FEATURES)}"
            )
        if self.comparison not in ("<", ">"):
            raise ValueError(f"signal {self.name}: the comparison must be < or >")
        if not isinstance(self.points, int):
            raise ValueError(
                f"signal {self.name}: points must be a whole number out of 100"
            )

    @property
    def raised(self) -> str:
        """The SQL predicate that triggers the signal."""
        return f"{self.feature} {self.comparison} {float(self.threshold)}D"

    @property
    def earned(self) -> str:
        """The SQL expression for the points that the signal contributes."""
        return f"if({self.raised}, {self.points}, 0)"


# The standard signals with their thresholds and weights.
STANDARD_SIGNALS = (
    Signal("wire", "wire_out_30d", ">", 5000, 25),
    Signal("case", "support_cases_30d", ">", 2, 20),
    Signal("sentiment", "avg_sentiment", "<", 0.4, 20),
    Signal("error", "error_count_30d", ">", 5, 15),
    Signal("idle", "active_days_30d", "<", 5, 20),
)
SIGNAL_FEATURES = tuple(signal.feature for signal in STANDARD_SIGNALS)


@dataclass(frozen=True)
class ScoringRules:
    """Scoring configuration: signals, HIGH and MEDIUM tier minimums, and the feature window."""

    signals: tuple[Signal, ...] = STANDARD_SIGNALS
    high_points: int = 70
    medium_points: int = 40
    window: timedelta = WINDOW

    def __post_init__(self) -> None:
        names = [signal.name for signal in self.signals]
        if not names or len(set(names)) < len(names):
            raise ValueError(
                "there must be at least one signal, and no two of the same name"
            )
        if self.medium_points > self.high_points:
            raise ValueError("the MEDIUM tier cannot start above the HIGH tier")
        if self.window <= timedelta(0):
            raise ValueError("the window must have a positive length")

    @classmethod
    def from_dict(cls, settings: Mapping) -> ScoringRules:
        """Build rules from settings in ``to_dict`` format, using defaults for missing keys."""
        settings = dict(settings)
        if unknown_keys := set(settings) - set(cls().to_dict()):
            raise ValueError(f"unknown setting {', '.join(sorted(unknown_keys))}")
        if "signals" in settings:
            settings["signals"] = tuple(
                Signal(**signal) for signal in settings["signals"]
            )
        if "window_days" in settings:
            settings["window"] = timedelta(days=settings.pop("window_days"))
        return cls(**settings)

    def to_dict(self) -> dict:
        """Return the rules as a JSON-serializable dict."""
        settings = asdict(self)
        settings["window_days"] = settings.pop("window") / timedelta(days=1)
        return settings

    @property
    def features(self) -> tuple[str, ...]:
        """The standard signals' features, plus any others used by the configured signals."""
        return tuple(
            dict.fromkeys([*SIGNAL_FEATURES, *(sig.feature for sig in self.signals)])
        )

    def signal(self, name: str) -> Signal:
        """Look up a signal by name."""
        for signal in self.signals:
            if signal.name == name:
                return signal
        raise ValueError(f"unknown signal {name!r}")

    def with_thresholds(self, **thresholds: float) -> ScoringRules:
        """Return a copy of the rules with the named signals' thresholds overridden."""
        overrides = {
            name: replace(self.signal(name), threshold=value)
            for name, value in thresholds.items()
        }
        return replace(
            self, signals=tuple(overrides.get(sig.name, sig) for sig in self.signals)
        )

    def points(self) -> Column:
        """Sum the points of all triggered signals, clamped to the range 0 to 100."""
        total_sql = " + ".join(signal.earned for signal in self.signals)
        return F.expr(f"least({MAX_POINTS}, greatest(0, {total_sql}))")


STANDARD_RULES = ScoringRules()


def score_features(
    features: DataFrame, rules: ScoringRules = STANDARD_RULES
) -> DataFrame:
    """Add ``points``, ``churn_score`` (0 to 1) and ``risk_class`` to each feature row."""
    return features.withColumn("points", rules.points()).selectExpr(
        "*",
        f"points / {MAX_POINTS} AS churn_score",
        f"""CASE WHEN points >= {rules.high_points} THEN 'HIGH'
                 WHEN points >= {rules.medium_points} THEN 'MEDIUM'
                 ELSE 'LOW' END AS risk_class""",
    )


def score_customers(
    bank: Bank, as_of: datetime, rules: ScoringRules = STANDARD_RULES
) -> DataFrame:
    """Return one row per registered customer with features, churn score and risk tier."""
    return score_features(customer_features(bank, as_of, rules.window), rules)


def score_customers_minimal(
    bank: Bank, as_of: datetime, rules: ScoringRules = STANDARD_RULES
) -> DataFrame:
    """Score customers, computing only ``registrations`` and the features in ``rules.features``.

    The standard rules read only wire transactions from the ledger and do not shuffle them.
    """
    keys = ("customer_id", "registrations")
    return score_features(
        customer_features(bank, as_of, rules.window, rules.features, keys), rules
    )


def with_profiles(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Join scores to customer profiles (name, segment and email), one row per registration."""
    profiles = customers.select("customer_id", "full_name", "segment", "email")
    return splittable_join(profiles, scores, ["customer_id"])


def churn_predictions(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the predictions table. Duplicate registrations each get a row with the same score."""
    return with_profiles(scores, customers).select(*PREDICTION_COLUMNS)


def risk_signals(
    features: DataFrame, rules: ScoringRules = STANDARD_RULES
) -> DataFrame:
    """Break down each score into the points contributed by each signal."""
    contributions = [
        f"{signal.earned} AS {signal.name}_points" for signal in rules.signals
    ]
    return score_features(features, rules).selectExpr(
        "customer_id", *contributions, "churn_score"
    )
