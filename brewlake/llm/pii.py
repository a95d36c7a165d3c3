"""Personal data in texts, replaced by consistent surrogates; SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.llm.text import read_table

MALE, FEMALE = r"Mr|Herr|Monsieur|Señor|Господин", r"Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# What each kind of entity looks like, tried in this order where a word begins.
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "ip": rf"{OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "secret": r"(?=[\da-fA-F]*+(?![\p{L}\p{N}]))(?=\d*[a-fA-F])[\da-fA-F]{32,}",
    "card": r"\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "phone": r"(?:\+?\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)|\d{3}[.-]\d{3}[.-]\d{4}(?!\d)",
    "name": rf"(?:{FEMALE}|{MALE})\.? \p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?",
}
ENTITY = r"(?<![\p{L}\p{N}])(?:(?<![._%+-])" + PATTERNS["email"] + "|" + "|".join(p for k, p in PATTERNS.items() if k != "email") + ")"

# Any text with an entity has a digit, an @ or one of these.
TITLES = ("Mr", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Господин", "Госпожа")

# How often a replacement in the exact format is tried.
FORMAT_ATTEMPTS = 8

SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "ze", "lu", "ni"),
    "cyrillic": ("ба", "де", "фи", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "зе", "лу", "ни"),
}


def matches(text: Column) -> Column:
    """The entities of a text in order."""
    hint = text.rlike(r"[\d@]")
    for title in TITLES:
        hint = hint | text.contains(title)
    return F.when(hint, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def kind(entity: Column) -> Column:
    """What kind of entity a match is."""
    found = F.lit("name")
    for name in ("phone", "card", "secret", "ip", "email"):
        found = F.when(entity.rlike(f"^(?:{PATTERNS[name]})$"), name).otherwise(found)
    return found


def digits(entity: Column) -> Column:
    return F.regexp_replace(entity, r"\D", "")


def is_name(entity: Column) -> Column:
    return entity.rlike(f"^(?:{PATTERNS['name']})$")


def units(entity: Column) -> Column:
    """What is replaced as one: a name's words, each behind its role (f or m for a given name by the title, - for a
    family name), else the entire entity.

    So "Mrs Anna Jones", "Mrs Jones" and "Anna Jones" keep what they have in common.
    """
    words = F.split(entity, " ")
    family = F.concat(F.lit("- "), F.element_at(words, -1))
    given = F.concat(F.when(entity.rlike(f"^(?:{FEMALE})"), "f ").otherwise("m "), words[1])
    return F.when(~is_name(entity), F.array(entity)).when(F.size(words) > 2, F.array(given, family)).otherwise(F.array(family))


def replaced(entity: Column, made: Column) -> Column:
    """The entity with the replacements of its units, from the map ``made``; a title stays."""
    words = F.transform(units(entity), lambda u: F.substring_index(F.element_at(made, u), " ", -1))
    name = F.array_join(F.concat(F.array(F.substring_index(entity, " ", 1)), words), " ")
    return F.when(is_name(entity), name).otherwise(F.element_at(made, entity))


def identity(unit: Column) -> Column:
    """Kind and normal form: all ways to write one number, address or word of a name are the same."""
    of = kind(unit)
    return F.concat_ws(":", of, F.lower(F.when(of.isin("phone", "card"), digits(unit)).otherwise(unit)))


def decimal_digits(noise: Column) -> Column:
    """Digits from 0 to 9, one for each three hexadecimal ones (uneven by under a fifth of a percent)."""
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(41)), lambda i: (F.conv(F.substring(noise, i * 3 + 1, F.lit(3)), 16, 10).cast("int") % 10).cast("string")), "")


def with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes its Luhn checksum right."""
    body = F.reverse(F.substring(number, F.lit(1), F.length(number) - 1))
    doubled = lambda c, i: F.when(i % 2 == 0, F.when(c * 2 > 9, c * 2 - 9).otherwise(c * 2)).otherwise(c)
    total = F.aggregate(F.transform(F.filter(F.split(body, ""), lambda c: c != ""), lambda c, i: doubled(c.cast("int"), i)), F.lit(0), lambda a, x: a + x)
    return F.concat(F.reverse(body), ((10 - total % 10) % 10).cast("string"))


def in_format(entity: Column, number: Column) -> Column:
    """The digits of ``number`` at the places where ``entity`` has digits."""
    characters = F.filter(F.split(entity, ""), lambda c: c != "")
    place = lambda i: F.length(digits(F.substring(entity, F.lit(1), i + 1)))
    return F.array_join(F.transform(characters, lambda c, i: F.when(c.rlike(r"\d"), F.substring(number, place(i), F.lit(1))).otherwise(c)), "")


def person(noise: Column, unit: Column, attempt: Column) -> Column:
    """A made-up word for a name in the same role and script, a given name with an ending by gender.

    Every attempt has one more syllable than the last, so there are always words left.
    """
    cyrillic, role = unit.rlike(r"\p{IsCyrillic}$"), F.substring(unit, 1, 2)

    def syllables(script: str) -> Column:
        table = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        return F.array_join(F.transform(F.sequence(F.lit(1), attempt + 4), lambda i: F.element_at(table, F.conv(F.substring(noise, i, F.lit(1)), 16, 10).cast("int") + 1)), "")

    ending = F.when(role == "- ", "").when(cyrillic, F.when(role == "f ", "на").otherwise("н")).otherwise(F.when(role == "f ", "na").otherwise("n"))
    return F.concat(role, F.initcap(F.when(cyrillic, syllables("cyrillic")).otherwise(syllables("latin"))), ending)


def made_up(entities: DataFrame, key: str) -> DataFrame:
    """Add ``made``, the replacement of ``entity`` (identity ``name``) at its ``attempt``: the same kind and format.

    A format may have too few numbers or addresses for a corpus. After FORMAT_ATTEMPTS a replacement
    therefore gets further digits behind it, one more with each attempt.
    Each step is a column of its own, so that no step is computed twice.
    """
    entity, noise, number, of = (F.col(c) for c in ("entity", "noise", "number", "kind"))
    steps = entities.withColumn("kind", kind(entity)).withColumn("noise", F.sha2(F.concat_ws("|", F.lit(key), F.col("attempt").cast("string"), "name"), 512))
    steps = steps.withColumn("own_digits", digits(entity)).withColumn(
        "number", F.concat(F.substring("own_digits", 1, 1), F.substring(decimal_digits(noise), F.lit(1), F.length("own_digits") - 1))
    )
    steps = steps.withColumn("number", F.when(of == "card", with_check_digit(number)).otherwise(number))
    octets = F.array_join(F.array(*[F.conv(F.substring(noise, i, 2), 16, 10) for i in (1, 3, 5, 7)]), ".")
    domain = F.concat(F.lit("host-"), F.substring(F.sha2(F.concat(F.lit(key), F.lower(F.substring_index(entity, "@", -1))), 256), 1, 8), F.lit(".example"))
    email = F.concat(F.translate(F.substring(noise, 1, 14), "0123456789", "ghijklmnop"), F.lit("@"), domain)
    secret = F.substring(F.repeat(noise, F.ceil(F.length(entity) / 128).cast("int")), F.lit(1), F.length(entity))
    steps = steps.withColumn(
        "made",
        F.when(of == "email", email).when(of == "ip", octets).when(of == "secret", secret)
        .when(of.isin("card", "phone"), in_format(entity, number)).otherwise(person(noise, entity, F.col("attempt"))),
    )
    further = F.concat(F.col("made"), F.lit("-"), F.substring(decimal_digits(F.reverse(noise)), F.lit(1), F.col("attempt") - FORMAT_ATTEMPTS))
    steps = steps.withColumn("made", F.when((of != "name") & (F.col("attempt") > FORMAT_ATTEMPTS), further).otherwise(F.col("made")))
    upper = of.isin("email", "secret") & (F.upper(entity) == entity)
    return steps.select(*entities.columns, F.when(upper, F.upper("made")).otherwise(F.col("made")).alias("made"))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """The replacement of every way to write every entity: (entity, made), from rows (entity, name).

    A replacement is taken when another identity has it, or when it is itself an entity of the
    corpus; the identity first in order keeps a shared one, and the others try again until all
    replacements differ.
    """
    names = entities.groupBy("name").agg(F.min("entity").alias("entity"))
    known = names.select("name", "entity", F.lit(0).alias("attempt"))
    while True:
        made = saved(made_up(known, key).withColumn("made", identity(F.col("made"))), "surrogates")
        owners = made.groupBy("made").agg(F.min("name").alias("owner"), F.count("*").alias("n"))
        real = owners.join(names.select(F.col("name").alias("made")), "made", "left_semi").select("made", F.lit(None).cast("string").alias("owner"))
        shared = owners.where("n > 1").select("made", "owner").join(real.select("made"), "made", "left_anti")
        taken = saved(shared.union(real), "taken")
        if taken.isEmpty():
            break
        taken = taken.withColumnRenamed("made", "taken")
        again = F.col("taken").isNotNull() & ~F.col("name").eqNullSafe(F.col("owner"))
        known = made.join(taken, F.col("made") == F.col("taken"), "left").select("name", "entity", (F.col("attempt") + again.cast("int")).alias("attempt"))
    return made_up(entities.join(made.select("name", "attempt"), "name"), key).select("entity", "made")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace emails, IPv4 addresses, secrets, card and phone numbers and titled names in ``text``.

    A full name that has a title somewhere in a text is also replaced where it stands there without one.

    All columns stay; ``n_entities`` is added (it replaces a column of that name). One entity has
    the same surrogate in every document and format, different entities have different ones, and
    without the key a surrogate cannot be traced back. Only documents with an entity change, and
    only these are shuffled. A null text stays null; rows that repeat a doc_id are each treated
    by their own text; an empty table gives no rows.
    """
    docs = docs.drop("n_entities")
    hits = matches(F.col("text"))
    plain = docs.where(F.col("text").isNull() | (F.size(hits) == 0)).withColumn("n_entities", F.lit(0))
    parts = F.array_distinct(F.flatten(F.transform(F.array_distinct(hits), units)))
    found = saved(
        docs.select(F.xxhash64("doc_id", "text").alias("at"), F.explode(parts).alias("entity")).distinct().withColumn("name", identity(F.col("entity"))),
        "entities",
    )
    made = saved(surrogates(found.select("entity", "name").distinct(), key), "replacements")
    replacements = found.join(made, "entity").groupBy("at").agg(F.map_from_entries(F.collect_list(F.struct("entity", "made"))).alias("made"))
    marked = docs.where(F.size(hits) > 0).join(replacements, F.xxhash64(docs["doc_id"], docs["text"]) == replacements["at"])
    made = replacements["made"]
    without_title = lambda name: F.substring_index(name, " ", -2)
    full_names = F.array_distinct(F.filter(hits, lambda e: is_name(e) & (F.size(F.split(e, " ")) > 2)))

    def untitled(piece: Column) -> Column:
        whole_words = lambda e: F.concat(F.lit(r"(?<![\p{L}\p{N}])"), without_title(e), F.lit(r"(?![\p{L}\p{N}])"))
        return F.aggregate(full_names, piece, lambda text, e: F.regexp_replace(text, whole_words(e), without_title(replaced(e, made))))

    # The text between the entities, each piece followed by the replacement of the entity after it.
    pieces = F.zip_with(F.split("text", ENTITY, -1), F.transform(hits, lambda e: replaced(e, made)), lambda a, b: F.concat(untitled(a), F.coalesce(b, F.lit(""))))
    rebuilt = F.array_join(pieces, "")
    changed = marked.select(*[rebuilt.alias("text") if c == "text" else docs[c] for c in docs.columns], F.size(hits).alias("n_entities"))
    return plain.unionByName(changed)


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return with_surrogates(read_table(spark, data_dir, "documents"), key="corpus")
