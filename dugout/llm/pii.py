"""Replaces personal data by surrogates of the same type, script and format.

A surrogate depends on a secret key and on the entity alone, however it is
written: an address in any letter case, a number in any grouping, and a family
name with or without a given name get the same surrogate, in the format of each
mention.  Digits stay digits, vowels stay vowels and consonants stay consonants
of their script and case; letters of further scripts become others of their
script.  Titled names keep their title, and a given name is drawn from names of
the title's gender.
Surrogates are checked over the whole corpus: where two entities would get the
same one, or one that is itself an entity of the corpus, all but the first are
drawn again, until every entity has a surrogate of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.common import filled, saved
from dugout.sources.tables import read_table

KEY = "replace this key in production"

# The forms of personal data that are recognised, tried in this order at each place.
LOCAL_PART = r"[\p{L}\p{M}\p{N}._%+-]"
EMAIL = LOCAL_PART + r"++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)+"
IBAN = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
SOCIAL = r"\b\d{3}-\d{2}-\d{4}\b"
CARD = r"(?<!\w)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\w)"
PHONE = r"(?<!\w)(?:\+1[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)"
# A plus and 8 to 15 digits, however they are grouped.
INTERNATIONAL = r"(?<!\w)\+\d(?:(?:[ .-]?\(|\)[ .-]?|[ .\u00a0/-])?\d){7,14}(?!\w)"
NAME = r"\b(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señor|Señora)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"
OTHERS = "|".join([IBAN, ADDRESS, SOCIAL, CARD, PHONE, INTERNATIONAL, NAME])
# An address is looked for only where its local part can begin: at the start of a run of its characters, or right after
# the mention before.  All others begin with a capital, a digit, a plus or a bracket, which rules out most places at once.
PATTERN = rf"(?:(?<!{LOCAL_PART})|\G){EMAIL}|(?=[A-Z0-9+(])(?:{OTHERS})"

# The calling codes of countries have one to three digits.
CALLING_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
MARKS = " \u00a0.-/()+"

FEMALE_TITLE = r"^(Mrs|Ms|Frau|Madame|Señora)\b"
FEMALE_NAMES = ["Anna", "Clara", "Elena", "Irene", "Julia", "Laura", "Maria", "Sofia"]
MALE_NAMES = ["Adam", "Daniel", "Felix", "Hugo", "Lucas", "Martin", "Oscar", "Simon"]
# Vowels and consonants of the scripts whose letters are replaced like for like.
ALPHABETS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзклмнпрстфхцчш", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
ACCENTED, PLAIN = "àáâäãåèéêëìíîïòóôöõùúûüñçß", "aaaaaaeeeeiiiiooooouuuuncs"


def draws(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """64 hexadecimal digits that depend on the key, the entity and the attempt."""
    return F.sha2(F.concat_ws("\n", F.lit(key), kind, attempt.cast("string"), entity).cast("binary"), 256)


def _number(hexes: Column, place: Column | int) -> Column:
    start = F.lit(1) + F.pmod(F.lit(place) if isinstance(place, int) else place, F.lit(60))
    return F.conv(F.substr(hexes, start, F.lit(4)), 16, 10).cast("int")


def script_letters(letter: Column) -> Column:
    """The letters, or for a digit the digits, in the same row of 32 of the code chart, where one script stands."""
    row = F.ascii(letter) - F.pmod(F.ascii(letter), F.lit(32))
    signs = F.transform(F.sequence(row, row + 31), lambda c: F.decode(F.unhex(F.lpad(F.hex(c), 8, "0")), "UTF-32"))
    return F.when(letter.rlike(r"\p{Nd}"), F.filter(signs, lambda c: c.rlike(r"\p{Nd}"))).otherwise(
        F.filter(signs, lambda c: c.rlike(r"[\p{Ll}\p{Lo}\p{Lm}]")))


def like_for_like(text: Column, hexes: Column) -> Column:
    """Digits, vowels and consonants replaced by others of their kind; everything else stays.

    Places are counted from the end and without marks, so they do not depend on grouping.
    """

    def drawn(i: Column) -> Column:
        letter = F.substr(text, i, F.lit(1))
        small = F.translate(F.lower(letter), ACCENTED, PLAIN)
        number = _number(hexes, F.length(F.translate(F.substr(text, i), MARKS, "")) * 7)
        new = F.when(small.between("0", "9"), F.pmod(number, F.lit(10)).cast("string"))
        cased = lambda picked: F.when(letter == F.lower(letter), picked).otherwise(F.upper(picked))
        for alphabet in ALPHABETS:
            picked = F.substr(F.lit(alphabet), F.lit(1) + F.pmod(number, F.lit(len(alphabet))), F.lit(1))
            new = new.when(F.contains(F.lit(alphabet), small), cased(picked))
        further = F.get(F.transform(F.array(script_letters(small)), lambda of: F.get(of, F.pmod(number, F.size(of)))), F.lit(0))
        return new.when((F.ascii(small) > 127) & small.rlike(r"[\p{L}\p{Nd}]"), cased(further)).otherwise(letter)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), drawn), "")


def entity_key(entity: Column) -> Column:
    """What all ways of writing an entity share: the lower-case address, the family name, or the letters and digits."""
    number = F.regexp_replace(entity, r"^\+1(?=\D*(?:\d\D*){10}$)|\(0\)|[^\p{L}\p{N}+]", "")
    return (F.when(F.contains(entity, F.lit("@")), F.lower(entity)).when(entity.rlike(f"^{ADDRESS}$"), entity)
            .when(entity.rlike(f"^{NAME}$"), F.concat(F.lit("family "), F.lower(F.substring_index(entity, " ", -1))))
            .otherwise(number))


def person_key(entity: Column) -> Column:
    """Gender, given and family name of a name that has both; null for all else."""
    parts = F.split(entity, " ")
    return F.when(entity.rlike(f"^{NAME}$") & (F.size(parts) > 2), F.concat_ws(
        " ", F.lit("person"), F.when(entity.rlike(FEMALE_TITLE), "f").otherwise("m"), F.lower(F.get(parts, F.lit(1))), F.lower(F.get(parts, F.lit(2)))))


def given_name(person: Column, attempt: Column, key: str) -> Column:
    """A given name of the person's gender; from the fourth attempt on a compound one, so that they never run out."""

    def of(hexes: Column) -> Column:
        names = F.when(person.startswith("person f "), F.array(*map(F.lit, FEMALE_NAMES))).otherwise(F.array(*map(F.lit, MALE_NAMES)))
        return F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(attempt - 1, F.lit(1))),
                                        lambda i: F.get(names, F.pmod(_number(hexes, i * 5), F.lit(8)))), "-")

    return F.get(F.transform(F.array(draws(F.lit("given"), person, attempt, key)), of), F.lit(0))


def surrogate(entity: Column, attempt: Column, given_attempt: Column, key: str) -> Column:
    """The replacement of a mention, at the given attempts for its entity and for its given name."""

    def of(hexes: Column) -> Column:
        local = like_for_like(F.substring_index(entity, "@", 1), hexes)
        # From the fourth attempt on hosts and family names grow, so that they never run out.
        longer = F.greatest(attempt - 2, F.lit(0))
        email = F.concat(local, F.lit("@mail"), F.pmod(_number(hexes, 3), F.lit(100)).cast("string"),
                         F.substr(hexes, F.lit(20), F.least(longer * 3, F.lit(40))), F.lit(".example."),
                         F.get(F.array(*map(F.lit, ["com", "net", "org"])), F.pmod(_number(hexes, 11), F.lit(3))))
        octets = F.array_join(F.array(*[F.lit(1) + F.pmod(_number(hexes, 4 * i), F.lit(223)) for i in range(4)]).cast("array<string>"), ".")
        parts = F.split(entity, " ")
        family = F.element_at(parts, -1)
        family = like_for_like(F.concat(family, F.repeat(F.lower(family), longer)), hexes)
        given = F.when(F.size(parts) > 2, given_name(person_key(entity), given_attempt, key))
        name = F.concat_ws(" ", F.get(parts, F.lit(0)), given, family)
        prefix = F.regexp_extract(
            entity, rf"^({CALLING_CODE}[ .-]?(?:\(0\)[ .-]?)?|[A-Z]{{2}}|\d(?=\d{{3}}[ -]?\d{{4}}[ -]?\d{{4}}[ -]?\d{{4}}$))?", 0)
        number = F.concat(prefix, like_for_like(F.substr(entity, F.length(prefix) + 1), hexes))
        return (F.when(F.contains(entity, F.lit("@")), email).when(entity.rlike(f"^{ADDRESS}$"), octets)
                .when(entity.rlike(f"^{NAME}$"), name).otherwise(number))

    # The lambda binds the draws, so they are computed once for all letters.
    return F.get(F.transform(F.array(draws(F.lit("surrogate"), entity_key(entity), attempt, key)), of), F.lit(0))


def surrogate_key(entity: Column, mention: Column, attempt: Column, key: str) -> Column:
    """The key that the surrogate of a key has, given one of its mentions."""
    parts = F.split(entity, " ")
    person = F.concat_ws(" ", F.get(parts, F.lit(0)), F.get(parts, F.lit(1)), F.lower(given_name(entity, attempt, key)), F.get(parts, F.lit(3)))
    return F.when(entity.startswith("person "), person).otherwise(
        F.get(F.transform(F.array(surrogate(mention, attempt, F.lit(0), key)), entity_key), F.lit(0)))


def found_entities(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))


def redrawn(entities: DataFrame, key: str) -> DataFrame:
    """The entities (entity, attempt) whose first surrogate is taken, with the attempt that gives a free one.

    Entities are given by their keys, each with one mention.  An entity keeps
    its surrogate if no entity has the same key as it and it is the first of
    those that drew it; the others draw again.
    """
    drawn = saved(entities.withColumn("attempt", F.lit(0))
                  .withColumn("surrogate", surrogate_key(F.col("entity"), F.col("mention"), F.col("attempt"), key)), "surrogates")
    while True:
        firsts = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "entity")).alias("first"))
        real = drawn.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        judged = drawn.join(firsts, "surrogate").join(real, "surrogate", "left")
        taken = saved(judged.where(F.col("real").isNotNull() | (F.col("first.entity") != F.col("entity")))
                      .select("entity", "mention", (F.col("attempt") + 1).alias("attempt")), "taken-surrogates")
        if taken.isEmpty():
            return drawn.where("attempt > 0").select("entity", "attempt")
        again = taken.withColumn("surrogate", surrogate_key(F.col("entity"), F.col("mention"), F.col("attempt"), key))
        drawn = saved(drawn.join(taken.select("entity"), "entity", "left_anti").unionByName(again), "surrogates")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: doc_id, text with surrogates, n_entities.

    Null text stays null.  Rows that share a document id, or have none, are
    replaced alike.
    """
    entities = saved(docs.select("doc_id", found_entities(F.col("text")).alias("entities")).where(F.size("entities") > 0), "entities")
    mentions = entities.select("doc_id", F.explode("entities").alias("mention"))
    each = mentions.select("doc_id", "mention", F.explode(F.array_compact(F.array(
        entity_key(F.col("mention")), person_key(F.col("mention"))))).alias("entity"))
    moved = (each.join(redrawn(each.groupBy("entity").agg(F.min("mention").alias("mention")), key), "entity")
             .groupBy(F.col("doc_id").alias("id")).agg(F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("attempts")))
    moved = saved(moved, "redrawn-entities")
    rows = docs.select("doc_id", "text").join(moved, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    found = rows.select("doc_id", "text", "attempts", found_entities(F.col("text")).alias("entities"))
    attempt = lambda k: F.coalesce(F.try_element_at("attempts", k), F.lit(0))
    new = F.transform("entities", lambda e: surrogate(e, attempt(entity_key(e)), attempt(person_key(e)), key))
    between = F.split(F.col("text"), PATTERN, -1)
    text = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, filled(b))), "")
    return found.select("doc_id", F.when(F.size("entities") > 0, text).otherwise(F.col("text")).alias("text"),
                        F.greatest(F.size("entities"), F.lit(0)).alias("n_entities"))


def documents_without_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return replace_personal_data(read_table(spark, sf_dir, "documents"), KEY)
