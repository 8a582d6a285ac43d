"""Member operators: population flags, annualised base and the repairs of
age, contribution base and sex.

Means over member categories (a handful of groups, one of which may hold a
large share of all members) are computed as small aggregates and joined back
null-safely, instead of windows that would send each category to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestats import INVENTORY_YEAR
from carestats import schema as S


def _flag(cond: Column) -> Column:
    """1 when ``cond`` holds, 0 otherwise (null conditions included)."""
    return F.when(cond, 1).otherwise(0)


def is_holder(kind: Column | None = None) -> Column:
    """Whether the kind of beneficiary (by default the column of that name) is the policy holder."""
    return (F.col("type_beneficiaire") if kind is None else kind) == S.HOLDER


def member_flags(members: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """Join year and month, population flags, beneficiary type and completed age.

    A holder is a row of type Adhérent. Active = holder of status Actif; new
    active = active who joined in ``year``; former active = active who joined
    before. ``age`` is the completed age on 31 December of ``year``.
    """
    holder = is_holder()
    annee_imm = F.year("date_immatriculation")
    active = holder & (F.col("type_adherent") == S.ACTIVE)
    return members.withColumns(
        {
            "annee_imm": annee_imm,
            "mois_imm": F.month("date_immatriculation"),
            "adherent_actif": _flag(active),
            "adherent_nvx_actif": _flag(active & (annee_imm == year)),
            "adherent_ancien_actif": _flag(active & (annee_imm < year)),
            "adherent_retraite": _flag(holder & (F.col("type_adherent") == S.RETIRED)),
            "adherent_conjoint_survivant": _flag(holder & (F.col("type_adherent") == S.WIDOWED)),
            "type_benef": F.when(holder, F.col("type_adherent")).otherwise(F.col("type_beneficiaire")),
            "age": (F.lit(year) - F.year("dnaissance")).cast("int"),
        }
    )


def annualised_base(members: DataFrame) -> DataFrame:
    """Annual contribution base from the months contributed.

    base x 12 / least(months, 12); 0 when the months are missing or 0.
    """
    nm = F.col("nombre_mois")
    annual = F.col("assiette_cotisation") * 12 / F.least(nm, F.lit(12))
    return members.withColumn(
        "assiette_cotisation_annualisee",
        F.when(nm.isNotNull() & (nm != 0), annual).otherwise(F.lit(0.0)),
    )


def annualised_base_from_join_month(flagged: DataFrame) -> DataFrame:
    """Annual base when no months-contributed column exists.

    New actives: base x 12 / greatest(1, 12 - join month); former actives: the
    base itself; everyone else: null. Needs the columns of ``member_flags``.
    """
    base = F.col("assiette_cotisation")
    return flagged.withColumn(
        "assiette_cotisation_annualisee",
        F.when(
            F.col("adherent_nvx_actif") == 1,
            base * 12 / F.greatest(F.lit(1), F.lit(12) - F.col("mois_imm")),
        ).when(F.col("adherent_ancien_actif") == 1, base),
    )


def _attach(members: DataFrame, small: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Left-join a per-category aggregate on null-safe equal keys.

    It is broadcast: it has one row per combination of status, kind and sex codes, however many
    members there are, and a join that shuffled would send a third of them to one task.
    """
    renamed = small.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *cols)
    cond = None
    for k in keys:
        c = members[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return members.join(F.broadcast(renamed), cond, "left").drop(*[f"__k_{k}" for k in keys])


def repair_age(flagged: DataFrame) -> DataFrame:
    """Replace implausible or missing ages; add ``age_corr``, ``age_q`` and ``age_moy``.

    m0, m1, m2 are the mean plausible ages (0 < age < 110) of members sharing
    (type_adherent, type_beneficiaire, sexe), (type_adherent, sexe) and (sexe);
    a null category is a group of its own. First rule that applies:
    active under 15 -> 15; active over 70 -> m0; widowed holder under 16 -> 16;
    110 or more -> m0; missing or negative -> first non-null of m0, m1, m2;
    otherwise the age itself. ``age_q`` is the five-year band
    floor(age_corr / 5) + 1 and ``age_moy`` the mean of all known ages.

    The members are summed once per category; the other levels are windows over
    those few sums.
    """
    age = F.col("age")
    plausible = F.when((age > 0) & (age < 110), age)
    keys = ["type_adherent", "type_beneficiaire", "sexe"]
    sums = flagged.groupBy(*keys).agg(
        F.sum(plausible).alias("total"), F.count(plausible).alias("n"),
        F.sum(age).alias("total_known"), F.count(age).alias("n_known"),
    )

    def mean(by: list[str], total: str = "total", n: str = "n") -> Column:
        group = Window.partitionBy(*by)
        return F.try_divide(F.sum(total).over(group), F.sum(n).over(group))

    means = sums.select(
        *keys, F.try_divide("total", "n").alias("m0"), mean(["type_adherent", "sexe"]).alias("m1"), mean(["sexe"]).alias("m2"),
        mean([], "total_known", "n_known").alias("age_moy"),
    )
    out = _attach(flagged, means, keys, ["m0", "m1", "m2", "age_moy"])

    tb = F.col("type_benef")
    m0c, m1c, m2c = F.col("m0"), F.col("m1"), F.col("m2")
    age_corr = (
        F.when((age < 15) & (tb == S.ACTIVE), F.lit(15.0))
        .when((age > 70) & (tb == S.ACTIVE), m0c)
        .when((age < 16) & (tb == S.WIDOWED), F.lit(16.0))
        .when(age >= 110, m0c)
        .when(age.isNull() | (age < 0), F.coalesce(m0c, m1c, m2c))
        .otherwise(age.cast("double"))
    )
    return (
        out.withColumn("age_corr", age_corr)
        .withColumn("age_q", F.floor(F.col("age_corr") / 5) + 1)
        .drop("m0", "m1", "m2")
    )


def repair_age_dormant(flagged: DataFrame) -> DataFrame:
    """Age repair for dormant populations: everyone gets the floored mean age
    of their sex (the overall mean age when the sex is unknown)."""
    levels = flagged.rollup("sexe").agg(F.avg("age").alias("m"), F.grouping_id().alias("gid"))
    overall = levels.filter("gid = 1").select(F.col("m").alias("age_moy"))
    by_sex = (
        levels.filter("gid = 0")
        .select("sexe", F.floor(F.col("m")).cast("double").alias("sex_mean"))
        .crossJoin(overall)  # one row
    )
    out = _attach(flagged, by_sex, ["sexe"], ["sex_mean", "age_moy"])
    # A null sex is a group of its own in the rollup: it takes the overall mean.
    age_corr = F.when(F.col("sexe").isNotNull(), F.col("sex_mean")).otherwise(F.col("age_moy"))
    return (
        out.withColumn("age_corr", age_corr)
        .withColumn("age_q", F.floor(F.col("age_corr") / 5) + 1)
        .drop("sex_mean", "age_moy")
    )


def repair_base(members: DataFrame) -> DataFrame:
    """Replace a holder's missing or non-positive base by the mean positive
    holder base of the same status and sex (``assiette_corr``)."""
    base = F.col("assiette_cotisation")
    means = (
        members.filter(is_holder() & (base > 0))
        .groupBy("type_adherent", "sexe")
        .agg(F.avg(base).alias("assiettemoy"))
    )
    out = _attach(members, means, ["type_adherent", "sexe"], ["assiettemoy"])
    fix = is_holder() & (base.isNull() | (base <= 0))
    return out.withColumn(
        "assiette_corr", F.when(fix, F.col("assiettemoy")).otherwise(base)
    ).drop("assiettemoy")


def _opposite(sex: Column) -> Column:
    return F.when(sex == "M", "F").when(sex == "F", "M")


def repair_sex(members: DataFrame) -> DataFrame:
    """Infer an unknown holder (spouse) sex as the opposite of the spouse
    (holder) sex of the same household (``sexe_corr``).

    Households are non-null ``id_adherent`` values; when known values disagree
    M is taken. One aggregate per household, joined back; no chaining.
    """
    tb = F.col("type_beneficiaire")
    sexe = F.col("sexe")
    households = (
        members.filter(F.col("id_adherent").isNotNull())
        .groupBy("id_adherent")
        .agg(
            F.max(F.when(tb == S.HOLDER, sexe)).alias("holder_sex"),
            F.max(F.when(tb == S.SPOUSE, sexe)).alias("spouse_sex"),
            F.max(tb == S.HOLDER).alias("has_holder"),
            F.max(tb == S.SPOUSE).alias("has_spouse"),
        )
        .withColumnRenamed("id_adherent", "__household")
    )
    out = members.join(households, members["id_adherent"] == households["__household"], "left")
    sexe_corr = (
        F.when(
            sexe.isNull() & (tb == S.HOLDER) & F.coalesce(F.col("has_spouse"), F.lit(False)),
            _opposite(F.col("spouse_sex")),
        )
        .when(
            sexe.isNull() & (tb == S.SPOUSE) & F.coalesce(F.col("has_holder"), F.lit(False)),
            _opposite(F.col("holder_sex")),
        )
        .otherwise(sexe)
    )
    return out.withColumn("sexe_corr", sexe_corr).drop(
        "__household", "holder_sex", "spouse_sex", "has_holder", "has_spouse"
    )


PREPARED_MEMBER_COLUMNS = [
    "id_beneficiaire", "id_adherent", "type_adherent", "type_beneficiaire", "dnaissance",
    "sexe", "assiette_cotisation", "date_fermeture_droits", "ville", "date_immatriculation",
    "nombre_mois", "annee_imm", "mois_imm", "adherent_actif", "adherent_nvx_actif",
    "adherent_ancien_actif", "adherent_retraite", "adherent_conjoint_survivant", "type_benef",
    "age", "assiette_cotisation_annualisee", "age_corr", "age_q", "age_moy",
]


def prepare_members(typed: DataFrame, year: int = INVENTORY_YEAR) -> DataFrame:
    """Typed members with flags, annualised base, repaired age and age bands.

    No row is dropped; the inputs use ``age_corr`` as a member's age. Without a
    months column the annual base follows from the join month.
    """
    annualised = annualised_base if "nombre_mois" in typed.columns else annualised_base_from_join_month
    repaired = repair_age(annualised(member_flags(typed, year)))
    return repaired.select(*[c for c in PREPARED_MEMBER_COLUMNS if c in repaired.columns])


def current_members(typed: DataFrame) -> DataFrame:
    """Merge re-sent member rows into one current row per person.

    A re-send of a person carries another base and an end of rights, so the
    current version is the one with the latest end of rights (a missing end
    counting as earliest), then the one with the most filled-in values; any
    remaining tie is settled by the greatest row, so the result does not
    depend on the order of the files. Exact copies collapse. The choice is a
    ``max`` over a struct: it aggregates map-side, so a person re-sent many
    times costs one row per task before the shuffle.
    """
    others = [c for c in typed.columns if c != "id_beneficiaire"]
    filled = sum((F.col(c).isNotNull().cast("int") for c in others), F.lit(0))
    end = F.coalesce(F.col("date_fermeture_droits"), F.lit("0001-01-01").cast("date"))
    best = F.max(F.struct(end.alias("__end"), filled.alias("__filled"), *[F.col(c) for c in others]))
    return typed.groupBy("id_beneficiaire").agg(best.alias("v")).select(
        "id_beneficiaire", *[F.col(f"v.{c}").alias(c) for c in others]
    )
