"""Column names and types of the property tables, and the fixed column lists the jobs use."""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 columns of a yearly snapshot file, in file order, with their types in parcel_snapshots.
SNAPSHOT_COLUMNS: list[tuple[str, str]] = [
    ("parcelid", "bigint"),
    ("airconditioningtypeid", "int"),
    ("architecturalstyletypeid", "int"),
    ("basementsqft", "double"),
    ("bathroomcnt", "double"),
    ("bedroomcnt", "double"),
    ("buildingclasstypeid", "int"),
    ("buildingqualitytypeid", "int"),
    ("calculatedbathnbr", "double"),
    ("decktypeid", "int"),
    ("finishedfloor1squarefeet", "double"),
    ("calculatedfinishedsquarefeet", "double"),
    ("finishedsquarefeet12", "double"),
    ("finishedsquarefeet13", "double"),
    ("finishedsquarefeet15", "double"),
    ("finishedsquarefeet50", "double"),
    ("finishedsquarefeet6", "double"),
    ("fips", "int"),
    ("fireplacecnt", "double"),
    ("fullbathcnt", "double"),
    ("garagecarcnt", "double"),
    ("garagetotalsqft", "double"),
    ("hashottuborspa", "string"),
    ("heatingorsystemtypeid", "int"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("lotsizesquarefeet", "double"),
    ("poolcnt", "double"),
    ("poolsizesum", "double"),
    ("pooltypeid10", "int"),
    ("pooltypeid2", "int"),
    ("pooltypeid7", "int"),
    ("propertycountylandusecode", "string"),
    ("propertylandusetypeid", "int"),
    ("propertyzoningdesc", "string"),
    ("rawcensustractandblock", "string"),
    ("regionidcity", "int"),
    ("regionidcounty", "int"),
    ("regionidneighborhood", "int"),
    ("regionidzip", "int"),
    ("roomcnt", "double"),
    ("storytypeid", "int"),
    ("threequarterbathnbr", "double"),
    ("typeconstructiontypeid", "int"),
    ("unitcnt", "double"),
    ("yardbuildingsqft17", "double"),
    ("yardbuildingsqft26", "double"),
    ("yearbuilt", "int"),
    ("numberofstories", "double"),
    ("fireplaceflag", "string"),
    ("structuretaxvaluedollarcnt", "double"),
    ("taxvaluedollarcnt", "double"),
    ("assessmentyear", "int"),
    ("landtaxvaluedollarcnt", "double"),
    ("taxamount", "double"),
    ("taxdelinquencyflag", "string"),
    ("taxdelinquencyyear", "int"),
    ("censustractandblock", "string"),
]

SNAPSHOT_NAMES: list[str] = [name for name, _ in SNAPSHOT_COLUMNS]
SNAPSHOT_TYPES: dict[str, str] = dict(SNAPSHOT_COLUMNS)
N_SNAPSHOT_FIELDS = len(SNAPSHOT_COLUMNS)

# The header line of every yearly snapshot file.
SNAPSHOT_HEADER = ",".join(SNAPSHOT_NAMES)

# Positions of the columns that hold numbers (the key included).
NUMERIC_POSITIONS: list[int] = [
    i for i, (_, t) in enumerate(SNAPSHOT_COLUMNS) if t in ("bigint", "int", "double")
]

LABEL = "taxvaluedollarcnt"
LABEL_POSITION = SNAPSHOT_NAMES.index(LABEL)

# Linear preset: 0-based field positions of the 13 features in a snapshot record.
LINEAR_FEATURE_POSITIONS: list[int] = [3, 4, 5, 8, 10, 11, 19, 21, 26, 27, 40, 44, 47]
LINEAR_FEATURES: list[str] = [SNAPSHOT_NAMES[i] for i in LINEAR_FEATURE_POSITIONS]

# Neural preset: the air-conditioning code, the county, ten continuous attributes, then the label.
AC_COLUMN = "airconditioningtypeid"
AC_DEPTH = 13
AC_MISSING_CODE = 5
COUNTY_COLUMN = "fips"
NEURAL_CONTINUOUS: list[str] = [
    "bathroomcnt",
    "lotsizesquarefeet",
    "bedroomcnt",
    "buildingqualitytypeid",
    "calculatedbathnbr",
    "calculatedfinishedsquarefeet",
    "regionidzip",
    "roomcnt",
    "yearbuilt",
    "taxamount",
]
PREPARED_COLUMNS: list[str] = [AC_COLUMN, COUNTY_COLUMN, *NEURAL_CONTINUOUS, LABEL]

# Numeric columns the feature profiles describe: the neural preset's continuous ones and the label.
PROFILED_COLUMNS: list[str] = [*NEURAL_CONTINUOUS, LABEL]


def snapshot_struct() -> T.StructType:
    """Typed schema of parcel_snapshots."""
    fields = [T.StructField(n, _spark_type(t), True) for n, t in SNAPSHOT_COLUMNS]
    fields.append(T.StructField("snapshot_year", T.IntegerType(), True))
    return T.StructType(fields)


def _spark_type(name: str) -> T.DataType:
    return {
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "double": T.DoubleType(),
        "string": T.StringType(),
    }[name]
