"""Replace personal data with surrogates of the same kind and format.

Detected entities are e-mail addresses, IPv4 addresses, payment card and phone
numbers, cloud access keys, tokens assigned to a name like `token` or `api_key`,
and names after a title. Each distinct entity gets
one surrogate, drawn from a keyed hash: a card number stays valid under its
check digit, a phone number keeps its country code and layout, a name keeps the
gender of its title and its script. The same entity has the same surrogate in
all documents, in whatever layout it is written.

Draws are checked against each other and against all real entities, and those
that collide are drawn again. So different entities stay different, and no
surrogate is somebody else's data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEMALE = "Mrs|Ms|Miss|Mme|Madame|Frau|Sra|Señora|Г-жа|Госпожа"
MALE = "Mr|Monsieur|Herr|Sr|Señor|Г-н|Господин"
_INITIALS = r"(?:\p{Lu}(?:\. ?| )){0,4}+"
_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: In order of precedence; each pattern but the last also fits its whole entity alone.
KINDS = {
    # starting only where letters or digits start keeps the search linear in long runs without spaces
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][\w.%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "card": r"(?<![\d+])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?(?:\d{7,12}|\d{1,2}(?:[ .-]\d{2}){3,4})|0\d(?:[ .-]\d{2}){4}"
             r"|(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4})(?!\w)",
    "key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "name": rf"\b(?:{FEMALE}|{MALE})\.? {_INITIALS}{_WORD}(?: {_INITIALS}(?!(?:{FEMALE}|{MALE})\.? ){_WORD}){{0,6}}",
    # the length is tested first, so that few places look back for what the token is assigned to
    "token": r"(?<![\w/+-])(?=[\w/+-]{20})(?=[A-Za-z_/+-]*+\d)(?<=(?i:token|secret|password|key)[\"']? ?[=:] ?[\"']?)[\w/+-]++=*+",
}
ENTITY = "|".join(KINDS.values())
#: Country codes of one and two digits; all others have three.
COUNTRY_CODE = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
MOST_DRAWS = 20  # for forms of fixed length
LATIN = ("ba", "de", "fi", "go", "lu", "ma", "ne", "pi", "ro", "su", "ta", "ve", "wi", "yo", "ka", "le")
CYRILLIC = ("ба", "де", "фи", "го", "лу", "ма", "не", "пи", "ро", "су", "та", "ве", "ви", "жо", "ка", "ле")


def _is(kind: str) -> Column:
    return F.col("kind") == kind


def _describe(value: Column) -> tuple[Column, Column]:
    """The kind of an entity, and how it is written without layout."""
    kind = reduce(lambda rest, k: F.when(value.rlike(f"^(?:{KINDS[k]})$"), k).otherwise(rest), reversed([k for k in KINDS if k != "token"]), F.lit("token"))
    digits = F.regexp_replace(value, r"\D", "")
    name = F.regexp_replace(F.regexp_replace(value, r"\.", " "), " +", " ")
    return kind, (F.when(kind.isin("card", "phone"), digits).when(kind == "email", F.lower(value))
                  .when(kind == "name", name).otherwise(value))


def _draw(secret: str) -> Column:
    """The surrogate of `plain`, from the hash of its draw."""
    stream = F.sha2(F.concat_ws("|", F.lit(secret), "kind", "plain", "draw"), 512)
    number = lambda i: F.conv(F.substring(stream, 1 + i * 2 % 126, F.lit(2)), 16, 10).cast("int")
    letter = lambda x, first: F.char(F.lit(ord(first)) + x % 26)
    alike = lambda x, i: (F.when(x.rlike("[0-9]"), (number(i) % 10).cast("string")).when(x.rlike("[A-Z]"), letter(number(i), "A"))
                          .when(x.rlike("[a-z]"), letter(number(i), "a")).otherwise(x))
    shape = lambda text: F.array_join(F.transform(F.split(text, ""), alike), "")
    tail = lambda keep: F.concat(F.substring("plain", 1, keep), shape(F.expr(f"substring(plain, {keep + 1})")))

    body = F.expr("left(plain, 1)").alias("b")
    card = F.concat(body, shape(F.expr("substring(plain, 2, length(plain) - 2)")))
    # from the right, every other digit counts twice, with its digits added
    double = lambda x, i: F.when(i % 2 == 0, x * 2 - F.when(x > 4, 9).otherwise(0)).otherwise(x)
    weighed = F.transform(F.transform(F.split(F.reverse(card), ""), lambda x: x.cast("int")), double)
    check = (10 - F.aggregate(weighed, F.lit(0), lambda a, x: a + x) % 10) % 10

    octets = F.concat_ws(".", (number(F.lit(0)) % 223 + 1).cast("string"), *(number(F.lit(i)).cast("string") for i in (1, 2, 3)))
    pick = lambda names, i: F.get(F.array(*map(F.lit, names)), number(i) % len(names))
    syllable = lambda names: F.array_join(F.transform(F.sequence(F.lit(0), F.col("draw") + 2), lambda i: pick(names, i)), "")
    # what stands before the last name: an initial for an initial, a word for a word
    other = lambda names, i: F.initcap(F.concat(pick(names, 2 * i + 20), pick(names, 2 * i + 21)))
    before = lambda names: F.array_join(F.transform(
        F.expr("slice(split(plain, ' '), 2, size(split(plain, ' ')) - 2)"),
        lambda word, i: F.concat(F.when(F.length(word) == 1, F.left(other(names, i), F.lit(1))).otherwise(other(names, i)), F.lit(" "))), "")
    title = F.regexp_extract("plain", r"^\S+ ", 0)
    female, cyrillic = F.col("plain").rlike(f"^(?:{FEMALE})"), F.regexp_extract("plain", r" (.+)", 1).rlike(r"\p{IsCyrillic}")
    name = F.when(cyrillic, F.concat(syllable(CYRILLIC), F.when(female, "кова").otherwise("ков"))).otherwise(
        F.concat(syllable(LATIN), F.when(female, "na").otherwise("no")))
    given = F.when(cyrillic, before(CYRILLIC)).otherwise(before(LATIN))
    token = F.when(F.col("plain").rlike("^[0-9a-f]+$"), F.rpad(stream, F.length("plain"), stream)).otherwise(shape(F.col("plain")))
    return (F.when(_is("email"), F.concat(shape(F.substring_index("plain", "@", 1)), F.substring(stream, F.lit(64), F.col("draw")), F.lit("@"), letter(number(F.lit(60)), "a"),
                                          letter(number(F.lit(61)), "a"), F.lit(".example.org")))
            .when(_is("address"), octets).when(_is("card"), F.concat(card, check.cast("string")))
            .when(_is("phone"), F.concat(F.regexp_extract("plain", COUNTRY_CODE, 0), shape(F.regexp_replace("plain", COUNTRY_CODE, "")))).when(_is("key"), tail(4)).when(_is("token"), token)
            .otherwise(F.concat(title, given, F.initcap(name))))


def _written_like(value: Column, surrogate: Column) -> Column:
    """The surrogate in the layout of `value`: digits take their places, capitals stay capitals, titles and initials keep their dots."""
    place = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), r"\D", ""))
    laid = F.transform(F.split(value, ""), lambda x, i: F.when(x.rlike("[0-9]"), F.substring(surrogate, place(i), F.lit(1))).otherwise(x))
    name = F.regexp_extract(surrogate, r"^\S+ (.*)$", 1)
    name = F.when(value.rlike(r" .*\."), F.regexp_replace(name, r"(?<!\p{L})(\p{L}) ", "$1. ")).otherwise(name)
    return (F.when(F.col("kind").isin("card", "phone"), F.array_join(laid, ""))
            .when(_is("name"), F.concat(F.regexp_extract(value, r"^\S+ ", 0), name))
            .when(_is("email") & (value == F.upper(value)), F.upper(surrogate)).otherwise(surrogate))


def choose_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """A surrogate for each distinct (kind, plain); no two are equal and none is in the table itself.

    E-mail addresses and names get longer with each draw, so there are always
    enough. The other forms have a fixed length: where so many entities share a form
    that MOST_DRAWS draws find no free surrogate, the last draw stands, though
    another entity may have it too.
    """
    drawn = entities.select("kind", "plain").distinct().withColumn("draw", F.lit(0)).checkpoint()
    real = drawn.select("kind", F.col("plain").alias("surrogate"), F.lit(True).alias("real"))
    same = Window.partitionBy("kind", "surrogate").orderBy("draw", "plain")
    while True:
        drawn = (drawn.withColumn("surrogate", _draw(secret)).join(real, ["kind", "surrogate"], "left")
                 .withColumn("again", F.col("real").isNotNull() | (F.row_number().over(same) > 1)).drop("real")
                 .withColumn("again", F.col("again") & (F.col("kind").isin("email", "name") | (F.col("draw") < MOST_DRAWS))).checkpoint())
        if drawn.where("again").isEmpty():
            return drawn.select("kind", "plain", "surrogate")
        drawn = drawn.select("kind", "plain", (F.col("draw") + F.col("again").cast("int")).alias("draw"))


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Texts with a surrogate in place of each entity: doc_id, n_entities and text.

    secret: the key of the draws; another one gives other surrogates.

    A null text stays null, an empty one empty. Surrogates depend on the texts
    alone, so null and repeated doc_ids stay as they are. Other columns are not
    read. No rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    # the test ends at a text's first entity; only texts that have one are searched to their end
    has_any = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    found = texts.where(has_any).withColumn("values", F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    with_any = found.withColumn("same_text", F.struct(F.xxhash64("text").alias("h"), F.length("text").alias("n"))).checkpoint()

    kind, plain = _describe(F.col("value"))
    values = (with_any.dropDuplicates(["same_text"]).select("same_text", F.posexplode("values").alias("place", "value"))
              .withColumn("kind", kind).withColumn("plain", plain))
    chosen = choose_surrogates(values, secret)
    new = (values.join(chosen, ["kind", "plain"]).groupBy("same_text")
           .agg(F.array_sort(F.collect_list(F.struct("place", _written_like(F.col("value"), F.col("surrogate")).alias("new")))).alias("new")))
    gaps = F.split("text", ENTITY, -1)
    text = F.array_join(F.zip_with(gaps, F.array_append(F.col("new.new"), ""), lambda gap, new: F.concat(gap, new)), "")
    replaced = with_any.join(new, "same_text").select("doc_id", F.size("values").cast("bigint").alias("n_entities"), text.alias("text"))
    return replaced.unionByName(texts.where(~has_any).select("doc_id", F.lit(0).cast("bigint").alias("n_entities"), "text"))
