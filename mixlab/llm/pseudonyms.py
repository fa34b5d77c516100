"""Personal data replaced by keyed surrogates of the same type and format.

Mail addresses, telephone numbers, card numbers, network addresses and names after a
title are found in every text. An entity gets one surrogate wherever it occurs and
however it is punctuated: digits become digits and letters letters, card numbers keep
a valid check digit, and names keep their number of words, their script and, by their
title, their gender. Whoever lacks the key cannot tell what a surrogate stands for.

Surrogates are proposed from a keyed digest. Where two entities get the same one, or
one that is itself an entity of the corpus, all but one try again, so that different
entities stay different.

Texts without personal data stay as they are, null ones too. Repeated rows are treated
alike; other columns are kept. An empty table gives no rows. All steps are Spark's own
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mixlab.llm.tables import stored

MALE, FEMALE = r"Mr|Herrn?|Señor|Monsieur|Господин", r"Mrs|Ms|Miss|Frau|Señora|Madame|Госпожа"
KINDS = {
    "mail": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "card": r"\b\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}\b",
    "network": r"\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b",
    "phone": r"(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}\b|\(\d{3}\) ?\d{3}-\d{4}\b|\b\d{3}-\d{3}-\d{4}\b",
    "name": rf"\b(?:{MALE}|{FEMALE})\b\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ANY = "|".join(KINDS.values())
#: Texts without any of these have no entity.
SIGNS = rf"[@\d]|\b(?:{MALE}|{FEMALE})\b"
SYLLABLES = {
    "latin": "ba,be,do,ka,le,li,lo,ma,mi,na,ne,no,ra,ri,ro,sa,se,ta,ti,va".split(","),
    "cyrillic": "ба,бе,до,ка,ле,ли,ло,ма,ми,на,не,но,ра,ри,ро,са,се,та,ти,ва".split(","),
}
#: Attempts to find a free surrogate as long as the entity, and how much longer it can then become.
SAME_LENGTH, MOST_LONGER = 4, 8
ENDINGS = {("latin", True): "n", ("latin", False): "na", ("cyrillic", True): "н", ("cyrillic", False): "на"}


def kind_of(entity: Column) -> Column:
    """The first kind that the whole entity matches."""
    matches = [F.when(entity.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in KINDS.items()]
    return F.coalesce(*matches)


def identity(kind: Column, entity: Column) -> Column:
    """What all spellings of an entity have in common."""
    name = F.regexp_replace(entity, rf"^(?:{MALE}|{FEMALE})\.? ", "")
    digits = F.regexp_replace(entity, r"\D", "")
    return F.lower(F.when(kind == "name", name).when(kind.isin("card", "phone"), digits).otherwise(entity))


def number(digest: Column, at: Column) -> Column:
    """One of the 64 bytes of a hexadecimal digest, over and over."""
    return F.conv(F.substring(digest, F.pmod(at, F.lit(64)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def respelled(entity: Column, digest: Column) -> Column:
    """Letters and digits replaced in place; the same for all punctuations of an entity."""

    def char(c: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), "[^A-Za-z0-9]", ""))
        n = number(digest, before)
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), n % 26 + 1, F.lit(1))
        return (
            F.when(c.rlike("[0-9]"), (n % 10).cast("string")).when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c)
        )

    return F.array_join(F.transform(F.split(entity, ""), char), "")


def with_check_digit(card: Column) -> Column:
    """The card number with the last digit that makes its Luhn sum a multiple of ten."""
    digits = F.split(F.substring(F.regexp_replace(card, r"\D", ""), 1, 15), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.concat(F.substring(card, F.lit(1), F.length(card) - 1), ((10 - total % 10) % 10).cast("string"))


def renamed(entity: Column, digest: Column, longer: Column) -> Column:
    """New names after the same title, ``longer`` by some syllables."""
    title = F.regexp_extract(entity, rf"^(?:{MALE}|{FEMALE})\.? ", 0)
    words = F.split(F.regexp_replace(entity, rf"^(?:{MALE}|{FEMALE})\.? ", ""), " ")

    def spelled(script: str, male: bool) -> Column:
        syllables = F.array(*map(F.lit, SYLLABLES[script]))

        def name(_: Column, i: Column) -> Column:
            parts = [F.get(syllables, number(digest, i * 4 + k) % len(SYLLABLES[script])) for k in range(4)]
            parts += [F.when(longer > k, F.get(syllables, number(digest, i * 4 + k + 32) % len(SYLLABLES[script]))).otherwise("") for k in range(MOST_LONGER)]
            return F.initcap(F.concat(*parts, F.lit(ENDINGS[script, male])))

        return F.array_join(F.transform(words, name), " ")

    male, cyrillic = title.rlike(rf"^(?:{MALE})\b"), entity.rlike(r"\p{IsCyrillic}")
    return F.concat(
        title,
        F.when(cyrillic & male, spelled("cyrillic", True)).when(cyrillic, spelled("cyrillic", False)).when(male, spelled("latin", True)).otherwise(spelled("latin", False)),
    )


def surrogate(kind: Column, entity: Column, digest: Column, longer: Column) -> Column:
    """The entity's replacement; names and addresses are ``longer`` by so many syllables or letters."""
    octets = F.concat_ws(".", *[number(digest, F.lit(k)).cast("string") for k in range(4)])
    top = F.substring_index(entity, ".", -1)
    more = F.substring(F.translate(digest, "0123456789", "ghijklmnop"), F.lit(100), longer)
    mail = F.concat(more, respelled(F.substring(entity, F.lit(1), F.length(entity) - F.length(top)), digest), top)
    return (
        F.when(kind == "mail", mail)
        .when(kind == "network", octets)
        .when(kind == "card", with_check_digit(respelled(entity, digest)))
        .when(kind == "name", renamed(entity, digest, longer))
        .otherwise(respelled(entity, digest))
    )


def assign(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (entity) with their surrogates, different for different identities.

    Identities whose surrogate is taken try again. Short names and addresses run out, so after
    ``SAME_LENGTH`` attempts theirs grow with every further one.
    """
    kind = kind_of(F.col("entity"))
    known = stored(entities.select("entity", kind.alias("kind")).withColumn("id", identity(F.col("kind"), F.col("entity"))), "entities")
    people = known.groupBy("kind", "id").agg(F.min("entity").alias("entity"))
    open_, done, attempt = people, [], 0
    while True:
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "id", F.lit(str(attempt))), 512)
        tried = open_.withColumn("digest", digest).withColumn("longer", F.lit(min(MOST_LONGER, max(0, attempt + 1 - SAME_LENGTH))))
        tried = tried.withColumn("new_id", identity(F.col("kind"), surrogate(F.col("kind"), F.col("entity"), F.col("digest"), F.col("longer"))))
        first = tried.groupBy("kind", "new_id").agg(F.min("id").alias("id")).join(people.select("kind", F.col("id").alias("new_id")), ["kind", "new_id"], "left_anti")
        taken = reduce(DataFrame.union, done).select("kind", "new_id") if done else None
        if taken is not None:
            first = first.join(taken, ["kind", "new_id"], "left_anti")
        given = stored(tried.join(first, ["kind", "new_id", "id"]).select("kind", "id", "digest", "longer", "new_id"), "surrogates")
        done.append(given)
        open_ = stored(open_.join(given, ["kind", "id"], "left_anti"), "unassigned")
        if open_.isEmpty():
            break
        attempt += 1
    digests = reduce(DataFrame.union, done).select("kind", "id", "digest", "longer")
    return known.join(digests, ["kind", "id"]).select("entity", surrogate(F.col("kind"), F.col("entity"), F.col("digest"), F.col("longer")).alias("surrogate"))


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in its texts, and the number of entities replaced as ``n_entities``."""
    text = F.col(text_col)
    row = F.xxhash64(F.struct(id_col), F.struct(text_col))
    found = docs.filter(text.rlike(SIGNS)).select(row.alias("row_"), F.posexplode(F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).alias("at", "entity"))
    found = stored(found.distinct(), "found-entities")
    new = stored(assign(found.select("entity").distinct(), key), "assigned")
    by_row = found.join(new, "entity").groupBy("row_").agg(F.sort_array(F.collect_list(F.struct("at", "surrogate"))).alias("new_"))
    between = F.split(text, ANY, -1)
    mended = F.array_join(
        F.flatten(F.zip_with(between, F.col("new_")["surrogate"], lambda rest, new: F.array(rest, F.coalesce(new, F.lit(""))))), ""
    )
    others = [F.col(f"`{c}`") if c != text_col else F.coalesce(F.when(F.col("new_").isNotNull(), mended), text).alias(c) for c in docs.columns]
    count = F.coalesce(F.size("new_"), F.lit(0)).cast("long")
    return docs.withColumn("row_", row).join(by_row, "row_", "left").select(*others, F.greatest(count, F.lit(0)).alias("n_entities"))
