"""Donor study configuration: column groups, their transformations and parameters."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from cohortmill.functions.dates import STRICT_ISO_FORMAT, compile_date_patterns
from cohortmill.operators.encode import indicator_name
from cohortmill.sources.tables import DATE_TEXTS, MEASURES

SEED = 42

# Missing values

# Reference year for computing age; the system clock is never used.
AS_OF_YEAR = 2020
# Date formats used by other systems. If several match a file, the first one listed is used.
COMMON_DATE_FORMATS = ("y-m-d", "y/m/d", "m/d/y", "d/m/y")
# Too sparse to be useful or worth imputing.
SPARSE_COLUMNS = ("veterans", "pvastate", "pcowners")
# Also sparse, but retained because they are imputed.
PROTECTED_COLUMNS = ("major", "pepstrfl", "wealth2")
# Imputation strategy per column.
FILL_STRATEGIES = {
    "income": "mean",
    "timelag": "median",
    "age": "median",
    "wealth2": "mode",
    "homeownr": "mode",
    "gender": "mode",
    "domain_code": "mode",
}
# These flags are only populated when true, so a missing value means false.
FLAG_FILLS = {"major": "0", "pepstrfl": "0"}

# Categorical encodings

# Code-to-integer mapping for each binary column.
BINARY_CODES = {"homeownr": {"H": 1, "U": 0}, "major": {"X": 1}, "pepstrfl": {"X": 1}}
# These gender codes are collapsed into O. F is the reference category for the two dummy variables.
OTHER_GENDERS = ("C", "J", "U", "A")
GENDER_DUMMIES = {"male": "M", "other": "O"}
# Urbanicity (urban, suburb, town, rural, city) followed by the neighbourhood's socioeconomic status.
DOMAIN_CODES = (
    "U1",
    "U2",
    "U3",
    "U4",
    "S1",
    "S2",
    "S3",
    "T1",
    "T2",
    "T3",
    "R1",
    "R2",
    "R3",
    "C1",
    "C2",
    "C3",
)
DOMAIN_PREFIXES = {
    "domain_u": "U",
    "domain_s": "S",
    "domain_t": "T",
    "domain_r": "R",
    "domain_c": "C",
}
# Weight of each major-donor recency, frequency and amount level.
MAJOR_DONOR_WEIGHTS = {
    "mdmaud_r": {"C": 3, "L": 2, "D": 1, "I": 1},
    "mdmaud_f": {"1": 1, "2": 2, "5": 3},
    "mdmaud_a": {"L": 1, "C": 2, "M": 3, "T": 4},
}
NOT_A_MAJOR_DONOR = "X"
ALLOWED_CODES = {
    **{name: tuple(codes) for name, codes in BINARY_CODES.items()},
    "gender": ("F", "M", *OTHER_GENDERS),
    "domain_code": DOMAIN_CODES,
    **{
        name: (*weights, NOT_A_MAJOR_DONOR)
        for name, weights in MAJOR_DONOR_WEIGHTS.items()
    },
}

MAJOR_DONOR_INDICATORS = {
    indicator_name(name, level): name
    for name, weights in MAJOR_DONOR_WEIGHTS.items()
    for level in weights
}
# Source column of each derived feature.
DERIVED_FROM = {
    "age": "dob",
    **MAJOR_DONOR_INDICATORS,
    **dict.fromkeys(GENDER_DUMMIES, "gender"),
    **dict.fromkeys(DOMAIN_PREFIXES, "domain_code"),
}
INDICATORS = (*MAJOR_DONOR_INDICATORS, *GENDER_DUMMIES, *DOMAIN_PREFIXES)

# Distributions

# Ratings are stored as numbers but treated as categorical.
RATINGS = ("wealth2",)
NUMERIC_MEASURES = tuple(name for name in MEASURES if name not in RATINGS)
PLOTTED_COLUMNS = (*(name for name in NUMERIC_MEASURES if name != "stategov"), "age")
# Nearly always 0, so these are plotted as binary indicators (value > 0).
PLOTTED_AS_PRESENCE = ("eth7", "eth10")
# Whisker lengths as multiples of the interquartile range (IQR).
DEFAULT_WHISKER = 7
WHISKERS = {
    "income": 1.5,
    "timelag": 1.5,
    "minramnt": 5,
    "hit": 1.5,
    "avggift": 1.5,
    "malevet": 2.5,
    "localgov": 7.5,
}

# Outlier detection

# Outlier threshold in standard deviations above the mean, and the long-tailed columns it applies to.
N_SIGMA = 5.0
SIGMA_COLUMNS = tuple(
    "timelag minramnt hit avggift malevet localgov fedgov afc4 afc6 numprm12 lastgift".split()
)
# Features clustered to detect multivariate outliers, and the maximum size of an outlier cluster.
SCREEN_FEATURES = tuple("""
    income timelag minramnt hit avggift cardprom malevet localgov stategov fedgov eth7
    afc4 afc5 afc6 vc1 vc2 vc3 vc4 numprm12 lastgift numprom age
    """.split())
SCREEN_CLUSTERS = 70
SCREEN_STARTS = 50
SMALL_GROUP_SIZE = 200
# A small cluster is only removed if it is also within this share of donors; otherwise a small input would be emptied.
SMALL_GROUP_SHARE = Fraction(2, 1000)

# The prepared table and its two views

PREPARED_COLUMNS = (
    *(name for name in SCREEN_FEATURES if name != "eth7"),
    *("wealth2", "homeownr", "major", "pepstrfl", "lastdate", "maxadate"),
    *INDICATORS,
)
# Each view standardises a subset of its columns and clusters on a few weakly correlated columns from that subset.
VALUE_VIEW = (
    *"income minramnt avggift cardprom numprom hit timelag numprm12 lastgift major lastdate maxadate wealth2".split(),
    *MAJOR_DONOR_INDICATORS,
)
VALUE_SCALED = (
    "income",
    "minramnt",
    "avggift",
    "cardprom",
    "numprm12",
    "lastgift",
    "major",
)
VALUE_FEATURES = ("income", "minramnt", "lastgift", "cardprom", "numprm12")

SOCIAL_SCALED = tuple(
    "malevet localgov stategov fedgov afc4 afc5 afc6 vc1 vc2 vc3 vc4 age".split()
)
SOCIAL_FEATURES = ("afc4", "afc5", "fedgov", "vc1")
SOCIAL_FLAGS = ("homeownr", "pepstrfl", *GENDER_DUMMIES, *DOMAIN_PREFIXES)
SOCIAL_VIEW = (*SOCIAL_SCALED, *SOCIAL_FLAGS)

VIEWS = {"value": VALUE_VIEW, "social": SOCIAL_VIEW}
SCALED = {"value": VALUE_SCALED, "social": SOCIAL_SCALED}
CLUSTERABLE = {
    "value": tuple(name for name in VALUE_VIEW if name not in DATE_TEXTS),
    "social": SOCIAL_SCALED,
}
STRONG_CORRELATION = 0.8

# Segmentation

SEGMENT_CLUSTERS = 100
SEGMENT_STARTS = 65
N_SEGMENTS = 3
KMODES_SWEEP = (1, 2, 3, 4)


@dataclass(frozen=True)
class Perspective:
    """A donor segmentation definition: the features to cluster on and the full set of features to profile."""

    name: str
    clustered: tuple[str, ...]
    profiled: tuple[str, ...]

    def on(self, features: Sequence[str]) -> "Perspective":
        """Return a copy that clusters on `features` and adds them to the profiled features."""
        return Perspective(
            self.name,
            tuple(features),
            tuple(dict.fromkeys([*self.profiled, *features])),
        )


VALUE = Perspective("value", VALUE_FEATURES, VALUE_FEATURES)
SOCIAL = Perspective("social", SOCIAL_FEATURES, SOCIAL_SCALED)


@dataclass(frozen=True)
class StudyConfig:
    """Configurable parameters for a study run.

    If a view's feature list is empty, its features are selected by rank correlation.
    `date_formats` are patterns or names from `functions.dates`, such as `dd.MM.yy` or `mixed`. Files read by header
    each use their best-matching format; in the export, each value uses the first format that parses it.
    """

    as_of_year: int = AS_OF_YEAR
    n_sigma: float = N_SIGMA
    screen_clusters: int = SCREEN_CLUSTERS
    screen_starts: int = SCREEN_STARTS
    small_cluster_size: int = SMALL_GROUP_SIZE
    small_cluster_share: Fraction = SMALL_GROUP_SHARE
    segment_clusters: int = SEGMENT_CLUSTERS
    segment_starts: int = SEGMENT_STARTS
    n_segments: int = N_SEGMENTS
    value_features: tuple[str, ...] = VALUE_FEATURES
    social_features: tuple[str, ...] = SOCIAL_FEATURES
    date_formats: tuple[str, ...] = (STRICT_ISO_FORMAT,)

    def __post_init__(self):
        allowed_features = {
            f"{view}_features": cols for view, cols in CLUSTERABLE.items()
        }
        for name, value in vars(self).items():
            if name == "date_formats":
                if not compile_date_patterns(value):
                    raise ValueError("date_formats must not be empty.")
            elif name not in allowed_features:
                if value <= 0:
                    raise ValueError(f"{name} must be positive, not {value}.")
            elif len(set(value).intersection(allowed_features[name])) != len(value):
                raise ValueError(
                    f"{name} must be different ones of {', '.join(allowed_features[name])}."
                )


DEFAULTS = StudyConfig()
GUIDED = StudyConfig(
    value_features=(), social_features=(), date_formats=COMMON_DATE_FORMATS
)
