"""Replace personal data and secrets by surrogates, in Spark SQL functions alone.

Emails, phone, card and social security numbers, IP addresses, access tokens
and names after a form of address are found by one pattern.  Each is cut into
atoms: a person's given name and surname, an email's local part and domain, or
the whole entity.  Every distinct atom gets one surrogate, drawn with a secret
key, so a person keeps one new name through the whole corpus, and colleagues
keep sharing a domain.  Names of a person whom a text names with a form of
address are replaced alike where they stand alone in that text.  Surrogates keep
the type and the written format: punctuation, upper case, digits for digits,
country code and top-level domain.  Names keep gender and script.

Surrogates are checked before use.  Where two atoms of a kind draw the same
one, or one that is itself found in the corpus, only the first keeps it and the
others draw again until all are distinct.  Only rows with entities are joined;
all other rows pass through unchanged and unshuffled.

Defined results: null and empty texts stay as they are.  Repeated rows get the
same surrogates.  Helper columns start with ``__pii``; an input column of such
a name is refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

#: Forms of address, by gender and script, that a name follows.
MALE = {"latin": ("Mr.", "Herr", "Señor", "Monsieur"), "cyrillic": ("господин", "Господин")}
FEMALE = {"latin": ("Mrs.", "Ms.", "Frau", "Señora", "Madame"), "cyrillic": ("госпожа", "Госпожа")}
#: Given names from which surrogates are drawn.
GIVEN = {
    "given_m_latin": "Adam Bruno Carl Daniel Erik Felix Georg Hugo Ivan Jonas Leo Martin Noah Oscar Paul Robert Simon Thomas Victor Walter",
    "given_f_latin": "Alice Bella Clara Diana Emma Flora Greta Helen Irene Julia Laura Maria Nora Olivia Paula Rosa Sophie Teresa Vera Wilma",
    "given_m_cyrillic": "Алексей Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Сергей Тимур",
    "given_f_cyrillic": "Алина Вера Галина Дарья Елена Жанна Зоя Ирина Ксения Лидия Мария Нина Ольга Полина Раиса Софья",
}
#: Syllables of surrogate surnames, one for each hexadecimal digit.
SYLLABLES = {
    "surname_latin": "bar del fen gor hal kin lam mer nor pel ran sol tan ver wil zem",
    "surname_cyrillic": "бар дел вен гор зал кин лам мер нор пел ран сол тан вер жил зем",
}

_EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
_TOKEN = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36,}|sk-[0-9A-Za-z]{20,})(?![0-9A-Za-z])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IP = rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])"
_CARD = r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9])"
_SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_PHONE = (
    r"\+[0-9](?:[ ./()-]{0,2}[0-9]){4,14}(?![0-9])"
    r"|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
)
#: Country codes have one or two digits where listed, else three.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_TITLE = "(?:" + "|".join(t.replace(".", r"\.?") for g in (MALE, FEMALE) for s in g.values() for t in s) + ")"
#: A name or an initial; a genitive's ending is no part of it.
_WORD = r"\p{Lu}(?:\.(?= \p{Lu})|(?:\p{L}|['’-](?!s(?!\p{L}))(?=\p{L}))++)"
_NAME = rf"(?<![\p{{L}}\p{{N}}]){_TITLE} {_WORD}(?: {_WORD})*+"
#: Stands before the kind and the name where a known name stands alone.
_ALONE = "\u0002"
PATTERN = "|".join((_EMAIL, _TOKEN, _IP, _CARD, _SSN, _PHONE, _NAME))
#: Plain strings of which every form of address holds one; far cheaper to look for than the pattern.
_TITLE_PARTS = ("Mr", "Ms", "Herr ", "Frau ", "Señor", "Monsieur ", "Madame ", "осподин ", "оспожа ")


def _is(c: Column, pattern: str) -> Column:
    return c.rlike(f"^(?:{pattern})$")


def _letters(c: Column) -> Column:
    return F.regexp_extract_all(c, F.lit("(?s)."), F.lit(0))


def _names(entity: Column) -> Column:
    """(kind, written) of each name after a form of address: given names, then the surname."""
    title = F.regexp_replace(F.regexp_extract(entity, f"^({_TITLE}) ", 1), r"\.", "")
    script = F.when(title.isin(*[t for g in (MALE, FEMALE) for t in g["cyrillic"]]), "cyrillic").otherwise("latin")
    gender = F.when(title.isin(*[t.replace(".", "") for s in MALE.values() for t in s]), "m").otherwise("f")
    words = F.split(F.regexp_replace(entity, f"^{_TITLE} ", ""), " ")

    def named(word: Column, at: Column) -> Column:
        kind = F.when(at == F.size(words) - 1, F.concat(F.lit("surname_"), script)).otherwise(F.concat(F.lit("given_"), gender, F.lit("_"), script))
        return F.struct(kind.alias("kind"), word.alias("written"))

    return F.transform(words, named)


def _with_names_alone(found: DataFrame, text: str) -> DataFrame:
    """Add to each text's entities where its persons' names stand alone, and ``__pii_pattern``, which finds them all."""
    titled = F.filter("__pii_found", lambda e: _is(e, _NAME))
    names = F.filter(F.flatten(F.transform(titled, _names)), lambda n: ~n["written"].endswith("."))
    found = found.withColumn("__pii_names", names)
    written = F.transform("__pii_names", lambda n: n["written"])
    forms = F.array_distinct(F.concat(written, F.transform(written, F.upper), F.transform(written, F.initcap)))
    alone = F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(forms, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    any_name = F.size("__pii_names") > 0
    found = found.withColumn("__pii_pattern", F.when(any_name, alone).otherwise(F.lit(PATTERN)))

    def marked(entity: Column) -> Column:
        # Surnames first: a name may be one person's given name and another's surname.
        same = F.filter("__pii_names", lambda n: F.lower(n["written"]) == F.lower(entity))
        kind = F.array_max(F.transform(same, lambda n: n["kind"]))
        return F.when(kind.isNotNull(), F.concat(F.lit(_ALONE), kind, F.lit(_ALONE), entity)).otherwise(entity)

    every = F.transform(F.regexp_extract_all(F.col(text), F.col("__pii_pattern"), F.lit(0)), marked)
    return found.withColumn("__pii_found", F.when(any_name, every).otherwise(F.col("__pii_found"))).drop("__pii_names")


def _pieces(entity: Column) -> Column:
    """The entity as (kind, written) pieces; a piece without kind stays as written."""

    def piece(kind, written) -> Column:
        return F.struct((kind if isinstance(kind, Column) else F.lit(kind)).cast("string").alias("kind"), written.alias("written"))

    whole = F.when(_is(entity, _TOKEN), "token").when(_is(entity, _IP), "ip").when(_is(entity, _CARD), "card")
    whole = whole.when(_is(entity, _SSN), "ssn").otherwise("phone")
    at = r"^(.*)@(.*)(\.[^.]*)$"
    email = F.array(
        piece("local", F.regexp_extract(entity, at, 1)), piece(None, F.lit("@")),
        piece("domain", F.regexp_extract(entity, at, 2)), piece(None, F.regexp_extract(entity, at, 3)),
    )
    title = F.regexp_extract(entity, f"^{_TITLE} ", 0)
    name = F.concat(F.array(piece(None, title)), F.flatten(F.transform(
        _names(entity), lambda n: F.array(piece(n["kind"], n["written"]), piece(None, F.lit(" ")))
    )))
    name = F.slice(name, F.lit(1), F.size(name) - 1)
    alone = F.split(entity, _ALONE)
    # The country code stays.
    number = f"^({_COUNTRY})(.+)$"
    phone = F.array(piece(None, F.regexp_extract(entity, number, 1)), piece("phone", F.regexp_extract(entity, number, 2)))
    return (
        F.when(entity.startswith(_ALONE), F.array(piece(F.get(alone, F.lit(1)), F.get(alone, F.lit(2)))))
        .when(entity.contains("@"), email).when(_is(entity, _NAME), name)
        .when((whole == "phone") & entity.rlike(number), phone).otherwise(F.array(piece(whole, entity)))
    )


def _canonical(kind: Column, written: Column) -> Column:
    """What different spellings of one atom share."""
    low = F.lower(written)
    return (
        F.when(kind.isin("card", "ssn", "phone"), F.regexp_replace(written, "[^0-9]", ""))
        .when(kind == "surname_cyrillic", F.regexp_replace(low, "(ов|ев|ин)а$", "$1"))
        .when(kind == "token", written).otherwise(low)
    )


def _surrogate(key: str, attempt: int) -> Column:
    """The draw for an atom (kind, canonical): its own characters replaced by keyed ones of the same class."""
    kind, canonical = F.col("kind"), F.col("canonical")
    stream = F.array_join(
        F.transform(
            F.sequence(F.lit(0), F.floor(F.length(canonical) / 64).cast("int") + 1),
            lambda i: F.sha2(F.concat_ws("\u0001", F.lit(key), kind, canonical, F.lit(str(attempt)), i.cast("string")), 256),
        ), "",
    )
    n = F.length(canonical)
    digits = F.translate(stream, "abcdef", "274951")
    letters = F.translate(stream, "0123456789", "ghiklmnopr")

    def like(c: Column, k: Column) -> Column:
        digit = F.translate(k, "abcdef", "274951")
        letter = F.translate(k, "0123456789", "ghiklmnopr")
        return F.when(c.rlike("[0-9]"), digit).when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    same_classes = F.array_join(F.zip_with(_letters(canonical), _letters(F.substring(stream, F.lit(1), n)), like), "")
    prefix = F.regexp_extract(canonical, "^(AKIA|gh[pousr]_|sk-)", 1)
    token = F.when(prefix == "", F.substring(stream, F.lit(1), n)).otherwise(
        F.concat(prefix, F.substring(same_classes, F.length(prefix) + 1, n))
    )
    octet = [F.conv(F.substring(stream, 4 * k + 1, 4), 16, 10).cast("int") for k in range(4)]
    ip = F.concat_ws(".", (octet[0] % 223 + 1).cast("string"), *[(o % 256).cast("string") for o in octet[1:]])
    # Short words run out of distinct draws of their own length, so later draws are longer.
    word = F.concat(same_classes, F.substring(F.reverse(letters), 1, max(0, attempt - 1)))
    out = F.when(kind == "token", token).when(kind == "ip", ip).when(kind.isin("local", "domain"), word)
    for k, names in GIVEN.items():
        table = F.array(*map(F.lit, names.split()))
        picks = [F.element_at(table, (F.conv(F.substring(stream, 6 * a + 1, 6), 16, 10).cast("int") % len(names.split()) + 1).cast("int")) for a in range(min(attempt + 1, 10))]
        out = out.when(kind == k, F.lower(F.concat_ws("-", *picks)))
    for k, syllables in SYLLABLES.items():
        table = F.array(*map(F.lit, syllables.split()))
        parts = [F.element_at(table, (F.conv(F.substring(stream, a + 1, 1), 16, 10).cast("int") + 1).cast("int")) for a in range(3 + attempt)]
        out = out.when(kind == k, F.concat(*parts, F.lit("ов" if k.endswith("cyrillic") else "")))
    return out.otherwise(F.substring(digits, F.lit(1), n))


def _written_like(kind: Column, written: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the atom it replaces."""
    gaps = F.split(written, "[0-9]", -1)
    number = F.array_join(F.zip_with(gaps, _letters(surrogate), lambda g, d: F.concat(g, F.coalesce(d, F.lit("")))), "")
    cased = F.array_join(
        F.zip_with(_letters(written), _letters(surrogate), lambda c, k: F.when(c != F.lower(c), F.upper(k)).otherwise(F.coalesce(k, F.lit("")))), ""
    )
    female = F.when((kind == "surname_cyrillic") & F.lower(written).rlike("(ов|ев|ин)а$"), "а").otherwise("")
    name = F.concat(surrogate, female)
    name = F.when((F.length(written) > 1) & ~written.endswith(".") & (written == F.upper(written)), F.upper(name)).otherwise(
        F.array_join(F.transform(F.split(name, "-"), lambda w: F.initcap(w)), "-"))
    return (
        F.when(kind.isNull(), written).when(kind.isin("card", "ssn", "phone"), number).when(kind.isin("local", "domain"), cased)
        .when(kind.isin("token", "ip"), surrogate).otherwise(name)
    )


def draw_surrogates(atoms: DataFrame, key: str) -> DataFrame:
    """(kind, canonical, surrogate) with surrogates distinct within a kind and equal to no atom of the corpus."""
    spark = atoms.sparkSession
    path = scratch_path(spark, "surrogates")
    pending = atoms = atoms.select("kind", "canonical").distinct().checkpoint(eager=True)
    attempt = 0
    while True:
        drawn = pending.withColumn("surrogate", _surrogate(key, attempt))
        taken = atoms.select("kind", F.col("canonical").alias("surrogate"))
        if attempt:
            taken = taken.unionByName(spark.read.parquet(path).select("kind", "surrogate"))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("canonical").alias("canonical"))
        first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "canonical", "surrogate").write.mode("append").parquet(path)
        settled = spark.read.schema("kind string, canonical string, surrogate string").parquet(path)
        pending = pending.join(settled, ["kind", "canonical"], "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            return settled
        attempt += 1


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same rows and columns with every entity in ``text`` replaced by its surrogate."""
    if clash := [c for c in docs.columns if c.lower().startswith("__pii")]:
        raise ValueError(f"columns {clash} have names that this step uses itself")
    hinted = F.col(text).rlike("[0-9@]")
    for part in _TITLE_PARTS:
        hinted = hinted | F.col(text).contains(part)
    hinted = F.coalesce(hinted, F.lit(False))
    found = docs.where(hinted).withColumn("__pii_found", F.regexp_extract_all(F.col(text), F.lit(PATTERN), F.lit(0)))
    clean = found.where(F.size("__pii_found") == 0).select(*docs.columns)
    found = _with_names_alone(found.where(F.size("__pii_found") > 0), text)
    # Never null, so no filter on it computes all entities a second time.
    found = found.withColumn("__pii_list", F.coalesce(F.sha2(F.array_join("__pii_found", "\u0001"), 256), F.lit("")))
    # Texts with the same entities in the same order share one list of replacements.
    lists = found.groupBy("__pii_list").agg(F.first("__pii_found").alias("found")).checkpoint(eager=True)
    placed = lists.select("__pii_list", F.posexplode("found").alias("at", "entity"))
    pieces = placed.select("entity").distinct().select("entity", F.posexplode(_pieces(F.col("entity"))).alias("part", "piece"))
    pieces = pieces.select("entity", "part", "piece.*").withColumn("canonical", _canonical(F.col("kind"), F.col("written")))
    surrogates = draw_surrogates(pieces.where("kind is not null"), key)
    written = pieces.join(surrogates, ["kind", "canonical"], "left").select(
        "entity", "part", _written_like(F.col("kind"), F.col("written"), F.col("surrogate")).alias("new")
    )

    def in_order(position: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct(position, "new"))), lambda x: x["new"])

    entities = written.groupBy("entity").agg(F.array_join(in_order("part"), "").alias("new"))
    replacements = placed.join(entities, "entity").groupBy("__pii_list").agg(in_order("at").alias("__pii_new"))
    between = F.split(F.col(text), F.col("__pii_pattern"), -1)
    changed = found.join(replacements, "__pii_list").withColumn(
        text, F.array_join(F.zip_with(between, "__pii_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    )
    unchanged = docs.where(~hinted).unionByName(clean)
    return unchanged.unionByName(changed.select(*docs.columns))


#: Known to everyone.  Pass a secret key of your own where originals must not be guessed from surrogates.
DEFAULT_KEY = "starloom"


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Every document with personal data and secrets replaced."""
    return replace_entities(spark.read.parquet(f"{folder}/documents.parquet"), key)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str, key: str = DEFAULT_KEY) -> DataFrame:
    """All documents given, with personal data and secrets in their texts replaced."""
    return replace_entities(docs, key)
