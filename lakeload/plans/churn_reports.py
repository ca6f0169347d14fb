"""Reports over the subscriber base of the churn workbooks.

The subscriber base is one row per CustomerID: the row from the greatest
workbook path, then row number, picked by aggregates, with values converted as
curation converts them.  Every report is then one aggregation, grouping set
or small ranking over that base.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.casts import convert, to_decimal, trimmed
from lakeload.operators.dedupe import pick_per_key
from lakeload.operators.sequences import with_global_position
from lakeload.operators.topk import dense_rank_desc, top_k_per_group
from lakeload.plans.churn import KEY, ChurnInputs, data_rows
from lakeload.plans import reference_sql as _r
from lakeload.plans.reference_sql import SUBSCRIBERS_CTE as _SUBS
from lakeload.session import read_table, run_folder

# The eight service columns of the sheet, compared side by side.
SERVICES = (
    "Phone_Service",
    "Multiple_Lines",
    "Online_Security",
    "Online_Backup",
    "Device_Protection",
    "Tech_Support",
    "Streaming_TV",
    "Streaming_Movies",
)


def subscriber_base(sheet_rows: DataFrame, inputs: ChurnInputs) -> DataFrame:
    """One converted row per CustomerID, with the raw sheet columns kept and a ``churned`` flag."""
    rows = data_rows(sheet_rows).where(F.col(KEY).isNotNull())
    # One aggregate for each column, so that a report reads only those it uses.
    # Rows of the same workbook and number are copies.
    place = F.struct("workbook", "row_num")
    latest = rows.groupBy(KEY).agg(*[F.max_by(F.col(f"`{c}`"), place).alias(c) for c in rows.columns if c != KEY])
    typed = {}
    for m in inputs.analytics_mapping + inputs.customer_info_mapping:
        if m.sink != KEY:
            typed.setdefault(m.sink, convert(F.col(f"`{m.source}`"), m.data_type).alias(m.sink))
    raw = [F.col(f"`{c}`") for c in latest.columns if c != KEY and c not in typed]
    churned = F.coalesce(F.lower(trimmed(F.col("Churn_Label"))) == F.lit("yes"), F.lit(False))
    return latest.select(F.col(KEY), *typed.values(), *raw, churned.alias("churned"))


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscriber_base(read_table(spark, data_dir, "churn_sheet"), ChurnInputs.read(spark, data_dir))


def _rate(churned: Column, subscribers: Column) -> Column:
    return (churned.cast("double") / subscribers.cast("double")).alias("churn_rate")


def _counts():
    return [F.count(F.lit(1)).alias("subscribers"), F.count(F.when(F.col("churned"), 1)).alias("churned")]


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per contract type."""
    g = _base(spark, data_dir).groupBy(F.col("Contract").alias("contract")).agg(*_counts())
    return g.select("contract", "subscribers", "churned", _rate(F.col("churned"), F.col("subscribers")))


def churn_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate over every subset of contract, internet service and payment method."""
    base = _base(spark, data_dir).select(
        F.col("Contract").alias("contract"),
        F.col("InternetService").alias("internet_service"),
        F.col("PaymentMethod").alias("payment_method"),
        "churned",
    )
    g = base.cube("contract", "internet_service", "payment_method").agg(
        F.grouping_id("contract", "internet_service", "payment_method").cast("int").alias("level"), *_counts()
    )
    return g.select(
        "contract", "internet_service", "payment_method", "level", "subscribers", "churned",
        _rate(F.col("churned"), F.col("subscribers")),
    )


def tenure_band(tenure: Column) -> Column:
    """Tenure in months as a band label; NULL tenure is 'unknown'."""
    return (
        F.when(tenure.isNull(), F.lit("unknown"))
        .when(tenure < 0, F.lit("<0"))
        .when(tenure <= 12, F.lit("0-12"))
        .when(tenure <= 24, F.lit("13-24"))
        .when(tenure <= 48, F.lit("25-48"))
        .when(tenure <= 72, F.lit("49-72"))
        .otherwise(F.lit("73+"))
    )


def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and average monthly charge per tenure band."""
    g = _base(spark, data_dir).groupBy(tenure_band(F.col("Tenure")).alias("tenure_band")).agg(
        *_counts(), F.avg(F.col("MonthlyCharges").cast("double")).alias("avg_monthly_charges")
    )
    return g.select(
        "tenure_band", "subscribers", "churned", _rate(F.col("churned"), F.col("subscribers")), "avg_monthly_charges"
    )


def churn_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts and average churn score rolled up city > state > country > all."""
    base = _base(spark, data_dir).select(
        F.col("Country").alias("country"), F.col("State").alias("state"), F.col("City").alias("city"),
        "churned", "ChurnScore",
    )
    g = base.rollup("country", "state", "city").agg(
        F.grouping_id("country", "state", "city").alias("_g"),
        *_counts(),
        F.avg(F.col("ChurnScore").cast("double")).alias("avg_churn_score"),
    )
    level = (
        F.when(F.col("_g") == 0, F.lit("city"))
        .when(F.col("_g") == 1, F.lit("state"))
        .when(F.col("_g") == 3, F.lit("country"))
        .otherwise(F.lit("all"))
    )
    return g.select("country", "state", "city", level.alias("level"), "subscribers", "churned", "avg_churn_score")


def normalized_reason(reason: Column) -> Column:
    """Reason text trimmed, inner white space collapsed to one space, lower case."""
    return F.lower(F.trim(F.regexp_replace(reason, r"\s+", " ")))


def churn_reason_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated churn reasons by how many churned subscribers gave them, densely ranked."""
    base = _base(spark, data_dir).where(F.col("churned"))
    reasons = base.select(normalized_reason(F.col("ChurnReason")).alias("reason")).where(
        F.col("reason").isNotNull() & (F.col("reason") != "")
    )
    counted = reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("churned"))
    ranked = dense_rank_desc(counted, "churned")
    return ranked.select("reason", "churned", F.col("rank").cast("int"))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and lifetime value held by churned subscribers, per contract."""
    base = _base(spark, data_dir)
    money = T.DecimalType(20, 2)
    zero = F.lit(0).cast(money)
    g = base.groupBy(F.col("Contract").alias("contract")).agg(
        F.coalesce(F.sum(F.when(F.col("churned"), F.col("MonthlyCharges"))).cast(money), zero).alias("churned_monthly"),
        F.coalesce(F.sum("MonthlyCharges").cast(money), zero).alias("total_monthly"),
        F.coalesce(F.sum(F.when(F.col("churned"), F.col("CLTV"))).cast(money), zero).alias("churned_cltv"),
    )
    share = F.when(F.col("total_monthly") != 0, F.col("churned_monthly").cast("double") / F.col("total_monthly").cast("double"))
    return g.select("contract", "churned_monthly", "total_monthly", "churned_cltv", share.alias("share_at_risk"))


def churn_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate and average lifetime value per band of ten score points."""
    base = _base(spark, data_dir)
    band = (F.floor(F.col("ChurnScore") / 10) * 10).cast("int")
    g = base.groupBy(band.alias("score_band")).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count(F.when(F.col("ChurnValue") == 1, 1)).alias("churned_value"),
        F.avg(F.col("CLTV").cast("double")).alias("avg_cltv"),
    )
    rate = (F.col("churned_value").cast("double") / F.col("subscribers").cast("double")).alias("churn_rate")
    return g.select("score_band", "subscribers", "churned_value", rate, "avg_cltv")


def top_cltv_churners_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` churned subscribers with the highest lifetime value in each state."""
    base = _base(spark, data_dir).where(F.col("churned") & F.col("CLTV").isNotNull())
    rows = base.select(F.col("State").alias("state"), F.col(KEY), F.col("CLTV").alias("cltv"))
    top = top_k_per_group(rows, ["state"], [F.col("cltv").desc(), F.col(KEY).asc()], k)
    return top.select("state", F.col("rank").cast("int"), KEY, "cltv")


def service_adoption_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per service and value, for all eight service columns side by side."""
    base = _base(spark, data_dir)
    args = ", ".join(f"'{s}', `{s}`" for s in SERVICES)
    stacked = base.selectExpr(f"stack({len(SERVICES)}, {args}) AS (service, value)", "churned")
    g = stacked.groupBy("service", "value").agg(*_counts())
    return g.select("service", "value", "subscribers", "churned", _rate(F.col("churned"), F.col("subscribers")))


# Attributes compared between the export and the loaded table: (name, export column, table column).
TRACKED = (
    ("Churn", "Churn", "Churn"),
    ("Contract", "Contract", "Contract"),
    ("InternetService", "InternetService", "InternetService"),
    ("MonthlyCharges", "MonthlyCharges", "MonthlyCharges"),
    ("Tenure", "Tenure", "Tenure"),
    ("TotalCharges", "TotalCharges", "TotalCharges"),
)


def subscriber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For subscribers already loaded, the tracked attributes the new export changed."""
    base = _base(spark, data_dir).select(KEY, *[F.col(e).alias(f"new_{n}") for n, e, _ in TRACKED])
    loaded = read_table(spark, data_dir, "analytics_loaded").select(KEY, *[F.col(t).alias(f"old_{n}") for n, _, t in TRACKED])
    joined = base.join(loaded, KEY, "inner")
    flags = [F.when(~F.col(f"new_{n}").eqNullSafe(F.col(f"old_{n}")), F.lit(n)) for n, _, _ in TRACKED]
    changed = F.array_sort(F.array_compact(F.array(*flags)))
    return joined.select(KEY, changed.alias("changed")).where(F.size("changed") > 0)


def subscriber_churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a subscriber's churn label or contract from one export to the next.

    Exports follow each other by workbook path.  Case and surrounding white
    space make no difference; the values are returned as exported.
    """
    columns = [KEY, "workbook", "row_num", "Churn_Label", "Contract"]
    older = read_table(spark, data_dir, "subscriber_exports").select(*columns, F.lit(0).alias("current"))
    sheet = data_rows(read_table(spark, data_dir, "churn_sheet")).select(*columns, F.lit(1).alias("current"))
    values = F.struct(F.col("Churn_Label").alias("churn"), F.col("Contract").alias("contract"))
    exported = (
        older.union(sheet)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, "workbook")
        .agg(F.max_by(values, F.struct("row_num", "current")).alias("new"))
    )
    successive = Window.partitionBy(KEY).orderBy("workbook")
    pairs = exported.select(
        KEY, "new", F.lag("new").over(successive).alias("old"),
        F.lag("workbook").over(successive).alias("old_workbook"), F.col("workbook").alias("new_workbook"),
    ).where("old_workbook IS NOT NULL")
    attributes = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(f"old.{a}").alias("old_value"), F.col(f"new.{a}").alias("new_value"))
        for a in ("churn", "contract")
    ])
    plain = lambda c: F.lower(trimmed(F.col(c)))
    return (
        pairs.select(KEY, F.inline(attributes), "old_workbook", "new_workbook")
        .where(~plain("old_value").eqNullSafe(plain("new_value")))
    )


def subscriber_monthly_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscriber base per month of the exports: active, joined, lost and returned subscribers, churn rate and charges."""
    month = F.concat(F.regexp_extract("workbook", r"^raw/(\d{4}/\d{2})/", 1), F.lit("/01"))
    rows = read_table(spark, data_dir, "subscriber_exports").withColumn("month", F.try_to_date(month, "yyyy/MM/dd"))
    rows = rows.where("month IS NOT NULL").where(F.col(KEY).isNotNull())
    latest = pick_per_key(rows.select(KEY, "month", "workbook", "row_num", "Churn_Label", "Monthly_Charges"), [KEY, "month"], ["workbook", "row_num"])
    churned = F.coalesce(F.lower(trimmed(F.col("Churn_Label"))) == "yes", F.lit(False))
    before = F.lag("churned").over(Window.partitionBy(KEY).orderBy("month"))  # a row for each month of a subscriber
    states = latest.withColumn("churned", churned).withColumn("before", before)
    charges = F.sum(F.when(~F.col("churned"), to_decimal("Monthly_Charges", 10, 2)))
    months = states.groupBy("month").agg(
        F.expr("count_if(NOT churned)").alias("active"),
        F.expr("count_if(NOT churned AND before IS NULL)").alias("joined"),
        F.expr("count_if(churned AND NOT before)").alias("lost"),
        F.expr("count_if(NOT churned AND before)").alias("returned"),
        F.coalesce(charges, F.lit(0)).cast("decimal(20,2)").alias("monthly_charges"),
    )
    base = F.lag("active").over(Window.orderBy("month"))  # over one row for each calendar month
    rate = F.when(base > 0, F.col("lost") / base).alias("churn_rate")
    return months.select("month", "active", "joined", "lost", "returned", rate, "monthly_charges")


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate, per contract type, of the share of subscribers who stay beyond each tenure.

    A subscriber who has not churned counts as at risk up to the present tenure.
    """
    base = _base(spark, data_dir).where("Tenure >= 0")
    months = base.groupBy(F.col("Contract").alias("contract"), F.col("Tenure").alias("tenure")).agg(*_counts())
    by_contract = Window.partitionBy("contract")
    later = by_contract.orderBy(F.desc("tenure"))
    at_risk = months.select("contract", "tenure", F.sum("subscribers").over(later).alias("at_risk"), "churned")
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(by_contract.orderBy("tenure"))
    return at_risk.withColumn("survival", stayed)


# Columns the churn classifier uses: categorical text and numeric.
MODEL_CATEGORIES = (
    "Gender", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
    "PaperlessBilling", "PaymentMethod",
)
MODEL_NUMBERS = ("SeniorCitizen", "Tenure", "MonthlyCharges", "TotalCharges")


def churn_propensity_model(spark: SparkSession, data_dir: str, holdout_every: int = 5) -> DataFrame:
    """Train a logistic-regression churn classifier and score held-out subscribers.

    Subscribers at positions 5, 10, 15, ... in CustomerID order are held out;
    the model learns from the others.  Text attributes are one-hot encoded
    (a missing value is its own category); numbers get a missing-value
    indicator and are imputed with 0.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    base = _base(spark, data_dir)
    cols = [F.col(KEY), F.col("churned").cast("double").alias("label")]
    cols += [F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in MODEL_CATEGORIES]
    for c in MODEL_NUMBERS:
        v = F.col(c).cast("double")
        cols += [F.coalesce(v, F.lit(0.0)).alias(c), v.isNull().cast("double").alias(f"{c}_missing")]
    data = with_global_position(base.select(*cols), [F.col(KEY)])
    holdout = (F.col("position") % holdout_every) == 0
    train, test = data.where(~holdout), data.where(holdout)
    indexer = StringIndexer(
        inputCols=list(MODEL_CATEGORIES), outputCols=[f"{c}_ix" for c in MODEL_CATEGORIES], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in MODEL_CATEGORIES], outputCols=[f"{c}_oh" for c in MODEL_CATEGORIES],
        handleInvalid="keep",
    )
    numeric = list(MODEL_NUMBERS) + [f"{c}_missing" for c in MODEL_NUMBERS]
    assemble_num = VectorAssembler(inputCols=numeric, outputCol="num_raw")
    scaler = StandardScaler(inputCol="num_raw", outputCol="num", withMean=True, withStd=True)
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in MODEL_CATEGORIES] + ["num"], outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)
    folder = f"{run_folder(spark, 'churn-model')}/model"
    Pipeline(stages=[indexer, encoder, assemble_num, scaler, assemble, lr]).fit(train).write().save(folder)
    # A fitted model holds its training session, which cannot always be sent to the executors; a saved one does not.
    scored = PipelineModel.load(folder).transform(test)
    return scored.select(KEY, vector_to_array("probability")[1].alias("churn_probability"))


def charges_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly charges per contract.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partially aggregated on the map side; its rank error is 1/accuracy.
    """
    base = _base(spark, data_dir)
    q = base.groupBy(F.col("Contract").alias("contract")).agg(
        F.percentile_approx(F.col("MonthlyCharges").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("contract", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


# -- reference SQL (DuckDB) over the same tables --------------------------------

CHURN_RATE_BY_CONTRACT_SQL = f"""
WITH {_SUBS}
SELECT Contract AS contract, count(*) AS subscribers, count(*) FILTER (WHERE churned) AS churned,
       (count(*) FILTER (WHERE churned))::DOUBLE / count(*) AS churn_rate
FROM base GROUP BY Contract
"""

CHURN_RATE_CUBE_SQL = f"""
WITH {_SUBS}
SELECT Contract AS contract, Internet_Service AS internet_service, Payment_Method AS payment_method,
       CAST(grouping(Contract, Internet_Service, Payment_Method) AS INTEGER) AS level,
       count(*) AS subscribers, count(*) FILTER (WHERE churned) AS churned,
       (count(*) FILTER (WHERE churned))::DOUBLE / count(*) AS churn_rate
FROM base GROUP BY CUBE (Contract, Internet_Service, Payment_Method)
"""

CHURN_BY_TENURE_BAND_SQL = f"""
WITH {_SUBS}
SELECT CASE WHEN tenure IS NULL THEN 'unknown' WHEN tenure < 0 THEN '<0' WHEN tenure <= 12 THEN '0-12'
            WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 48 THEN '25-48' WHEN tenure <= 72 THEN '49-72'
            ELSE '73+' END AS tenure_band,
       count(*) AS subscribers, count(*) FILTER (WHERE churned) AS churned,
       (count(*) FILTER (WHERE churned))::DOUBLE / count(*) AS churn_rate,
       avg(monthly::DOUBLE) AS avg_monthly_charges
FROM base GROUP BY 1
"""

CHURN_BY_LOCATION_SQL = f"""
WITH {_SUBS}
SELECT Country AS country, State AS state, City AS city,
       CASE grouping(Country, State, City) WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       count(*) AS subscribers, count(*) FILTER (WHERE churned) AS churned, avg(score::DOUBLE) AS avg_churn_score
FROM base GROUP BY ROLLUP (Country, State, City)
"""

CHURN_REASON_RANKING_SQL = f"""
WITH {_SUBS},
reasons AS (
  SELECT lower(trim(regexp_replace(Churn_Reason, '\\s+', ' ', 'g'))) AS reason FROM base WHERE churned),
counted AS (SELECT reason, count(*) AS churned FROM reasons WHERE reason IS NOT NULL AND reason <> '' GROUP BY reason)
SELECT reason, churned, CAST(dense_rank() OVER (ORDER BY churned DESC) AS INTEGER) AS rank FROM counted
"""

REVENUE_AT_RISK_SQL = f"""
WITH {_SUBS}
SELECT Contract AS contract,
       coalesce(sum(monthly) FILTER (WHERE churned), 0)::DECIMAL(20,2) AS churned_monthly,
       coalesce(sum(monthly), 0)::DECIMAL(20,2) AS total_monthly,
       coalesce(sum(cltv) FILTER (WHERE churned), 0)::DECIMAL(20,2) AS churned_cltv,
       CASE WHEN coalesce(sum(monthly), 0) <> 0
            THEN coalesce(sum(monthly) FILTER (WHERE churned), 0)::DOUBLE / sum(monthly)::DOUBLE END AS share_at_risk
FROM base GROUP BY Contract
"""

CHURN_SCORE_BANDS_SQL = f"""
WITH {_SUBS}
SELECT CAST(floor(score / 10) * 10 AS INTEGER) AS score_band, count(*) AS subscribers,
       count(*) FILTER (WHERE churn_value = 1) AS churned_value,
       (count(*) FILTER (WHERE churn_value = 1))::DOUBLE / count(*) AS churn_rate,
       avg(cltv::DOUBLE) AS avg_cltv
FROM base GROUP BY 1
"""

TOP_CLTV_CHURNERS_PER_STATE_SQL = f"""
WITH {_SUBS},
ranked AS (
  SELECT State AS state, CustomerID, cltv,
         row_number() OVER (PARTITION BY State ORDER BY cltv DESC, CustomerID ASC) AS rank
  FROM base WHERE churned AND cltv IS NOT NULL)
SELECT state, CAST(rank AS INTEGER) AS rank, CustomerID, cltv FROM ranked WHERE rank <= 5
"""

SERVICE_ADOPTION_CHURN_SQL = f"""
WITH {_SUBS},
stacked AS (
  {" UNION ALL ".join(f"SELECT '{s}' AS service, {s} AS value, churned FROM base" for s in SERVICES)})
SELECT service, value, count(*) AS subscribers, count(*) FILTER (WHERE churned) AS churned,
       (count(*) FILTER (WHERE churned))::DOUBLE / count(*) AS churn_rate
FROM stacked GROUP BY service, value
"""

SUBSCRIBER_CHANGES_SQL = f"""
WITH {_SUBS},
j AS (SELECT b.*, a.Tenure AS o_tenure, a.Contract AS o_contract, a.InternetService AS o_internet,
             a.MonthlyCharges AS o_monthly, a.TotalCharges AS o_total, a.Churn AS o_churn
      FROM base b JOIN analytics_loaded a USING (CustomerID)),
c AS (
  SELECT CustomerID, list_sort(list_filter([
      CASE WHEN Churn_Label IS DISTINCT FROM o_churn THEN 'Churn' END,
      CASE WHEN Contract IS DISTINCT FROM o_contract THEN 'Contract' END,
      CASE WHEN Internet_Service IS DISTINCT FROM o_internet THEN 'InternetService' END,
      CASE WHEN monthly IS DISTINCT FROM o_monthly THEN 'MonthlyCharges' END,
      CASE WHEN tenure IS DISTINCT FROM o_tenure THEN 'Tenure' END,
      CASE WHEN total_charges IS DISTINCT FROM o_total THEN 'TotalCharges' END], lambda x: x IS NOT NULL)) AS changed
  FROM j)
SELECT * FROM c WHERE len(changed) > 0
"""

SUBSCRIBER_CHURN_HISTORY_SQL = """
WITH rows AS (
  SELECT CustomerID, workbook, row_num, 0 AS current, Churn_Label, Contract FROM subscriber_exports
  UNION ALL
  SELECT CustomerID, workbook, row_num, 1, Churn_Label, Contract FROM churn_sheet WHERE sheet = 'Telco_Churn'),
exported AS (
  SELECT * FROM rows WHERE CustomerID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CustomerID, workbook ORDER BY row_num DESC, current DESC) = 1),
long AS (
  SELECT CustomerID, workbook, 'churn' AS attribute, Churn_Label AS v FROM exported
  UNION ALL SELECT CustomerID, workbook, 'contract', Contract FROM exported),
pairs AS (
  SELECT CustomerID, attribute, lag(v) OVER w AS old_value, v AS new_value,
         lag(workbook) OVER w AS old_workbook, workbook AS new_workbook
  FROM long WINDOW w AS (PARTITION BY CustomerID, attribute ORDER BY workbook))
SELECT * FROM pairs
WHERE old_workbook IS NOT NULL AND lower(trim(old_value)) IS DISTINCT FROM lower(trim(new_value))
"""

CHURN_SURVIVAL_CURVE_SQL = f"""
WITH {_SUBS},
months AS (SELECT Contract AS contract, tenure, count(*) AS n, count(*) FILTER (churned) AS churned
           FROM base WHERE tenure >= 0 GROUP BY 1, 2),
risk AS (SELECT a.contract, a.tenure, a.churned, CAST(sum(b.n) AS BIGINT) AS at_risk
         FROM months a JOIN months b ON a.contract IS NOT DISTINCT FROM b.contract AND b.tenure >= a.tenure GROUP BY 1, 2, 3)
SELECT contract, tenure, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM risk
"""

SUBSCRIBER_MONTHLY_MOVEMENT_SQL = f"""
WITH counted AS (
  SELECT CustomerID, try_strptime(substr(workbook, 5, 7) || '/01', '%Y/%m/%d')::DATE AS month,
         coalesce(lower(trim(Churn_Label)) = 'yes', false) AS churned, {_r.decimal("Monthly_Charges", 10, 2)} AS charge
  FROM subscriber_exports WHERE regexp_matches(workbook, '^raw/\\d{{4}}/\\d{{2}}/') AND CustomerID IS NOT NULL
  QUALIFY month IS NOT NULL AND row_number() OVER (PARTITION BY CustomerID, month ORDER BY workbook DESC, row_num DESC) = 1),
states AS (SELECT *, lag(churned) OVER (PARTITION BY CustomerID ORDER BY month) AS before FROM counted),
months AS (
  SELECT month, count(*) FILTER (WHERE NOT churned) AS active, count(*) FILTER (WHERE NOT churned AND before IS NULL) AS joined,
         count(*) FILTER (WHERE churned AND NOT before) AS lost, count(*) FILTER (WHERE NOT churned AND before) AS returned,
         coalesce(sum(charge) FILTER (WHERE NOT churned), 0) AS charges
  FROM states GROUP BY month)
SELECT month, active, joined, lost, returned, lost / nullif(lag(active) OVER (ORDER BY month), 0) AS churn_rate,
       CAST(charges AS DECIMAL(20,2)) AS monthly_charges
FROM months
"""
