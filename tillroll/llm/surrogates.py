"""Personal data replaced by surrogates of the same type, script, gender and format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, stage

#: Titles that come before a person's name, by gender.
TITLES = {
    "m": "Mr|Herr|Señor|Sr|Monsieur|Господин",
    "f": "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Госпожа",
    "n": "Dr|Prof",
}
TITLE = rf"\b(?:{'|'.join(TITLES.values())})\b"
#: Names that are everyday words too: times of the year, qualities, colours, verbs. Alone and without a title they are taken for the word.
ORDINARY = (
    "April August June May March Monday Friday Sunday Summer Winter Spring Long Short Small Little Rich Strong Good Best Sharp "
    "Black Brown Gray Green White Hope Grace Faith Joy Will Mark Bill Page Price Rice Wood Stone Hill Field Lake Day"
).split()
NAME = rf"(?!{TITLE})\p{{Lu}}\p{{L}}+(?:-\p{{Lu}}\p{{L}}+)?"
#: Repeated parts never give characters back and addresses only start where a word does, so any text takes linear time.
ENTITIES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\w.])\d{4}(?:[ -]?\d{4}){3}(?!\w)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)",
    "person": rf"(?:{TITLE}\.? )++{NAME}(?: {NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in ENTITIES.values())

#: Given names by script and gender, and syllables of family names by script. Made-up people get names from these.
GIVEN = {
    "latin": {"m": "Adam Bruno David Erik Felix Hugo Ivan Leo Martin Oscar Paul Simon".split(),
              "f": "Alice Clara Diana Emma Flora Greta Helen Irene Julia Laura Nora Sofia".split(),
              "n": "Alex Andrea Charlie Dominique Jo Kim Robin Sam".split()},
    "cyrillic": {"m": "Антон Борис Виктор Глеб Иван Максим Олег Павел".split(),
                 "f": "Анна Вера Дарья Елена Ирина Мария Ольга Софья".split(),
                 "n": "Женя Саша Валя Шура".split()},
}
SYLLABLES = {
    "latin": "ba den fel gor han kel lar mon nar per ros sten tor val wen zim".split(),
    "cyrillic": "ба вен гор дан жел зор кал лен мир нов пет рос сол тер фед чен".split(),
}
#: Attempts after which a surrogate that still clashes also gets longer.
SAME_LENGTH_ATTEMPTS = 8


def _kind(value: Column) -> Column:
    out = F.when(value.rlike(f"^(?:{ENTITIES['email']})$"), "email")
    for kind in ("ip", "card", "phone"):
        out = out.when(value.rlike(f"^(?:{ENTITIES[kind]})$"), kind)
    return out.otherwise("person")


def _entity(kind: Column, value: Column) -> Column:
    """What makes two mentions the same entity: digits, or letters without case and title."""
    name = F.regexp_replace(F.lower(value), rf"(?iu)^(?:{TITLE}\.? )++", "")
    return F.when(kind.isin("card", "phone"), F.regexp_replace(value, r"\D", "")).when(kind == "person", name).otherwise(F.lower(value))


def _pattern(text: Column) -> Column:
    """What to replace in a text: every kind of mention, and the names after its titles wherever they stand, whole or in part."""
    titled = F.regexp_extract_all(text, F.lit(ENTITIES["person"]), F.lit(0))
    names = F.transform(titled, lambda x: F.regexp_replace(x, rf"^(?:{TITLE}\.? )++", ""))
    parts = F.filter(F.flatten(F.transform(names, lambda x: F.split(x, " "))), lambda x: ~x.isin(ORDINARY))
    forms = F.array_distinct(F.concat(F.filter(names, lambda x: x.contains(" ")), parts))
    longest_first = F.array_sort(forms, lambda a, b: F.char_length(b) - F.char_length(a))
    again = F.concat(F.lit(rf"{ANY}|(?<![\p{{L}}\p{{N}}_])(?=\p{{Lu}})(?iu:"), F.array_join(longest_first, "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    return F.when(F.size(forms) > 0, again).otherwise(ANY)


def _join_short_forms(people: DataFrame) -> DataFrame:
    """``people`` (place, pos, value, kind, entity) with single names joined to a full name of the same text.

    That is the last one before the mention, or else the first after it, that
    has the name as a part and whose titles don't contradict the mention's.
    """
    full = F.when(F.col("entity").contains(" "), F.col("entity"))
    known = F.min(_gender(F.col("value"))).over(Window.partitionBy("place", "entity"))
    parts = people.withColumn("known", known).select("*", F.posexplode(F.split("entity", " ")).alias("at", "part"))
    near = Window.partitionBy("place", "part").orderBy("pos")

    def nearest(other: str) -> Column:
        fits = F.when(F.col("known") != other, full)
        before = F.last(fits, ignorenulls=True).over(near.rowsBetween(Window.unboundedPreceding, 0))
        return F.coalesce(before, F.first(fits, ignorenulls=True).over(near.rowsBetween(0, Window.unboundedFollowing)))

    gender = _gender(F.col("value"))
    person = F.when(gender == "m", nearest("f")).when(gender == "f", nearest("m")).otherwise(nearest(""))
    return parts.withColumn("entity", F.coalesce(full, person, "entity")).where("at = 0").select(*people.columns)


def _gender(value: Column) -> Column:
    return F.when(value.rlike(rf"^(?:{TITLES['m']})\b"), "m").when(value.rlike(rf"^(?:{TITLES['f']})\b"), "f").otherwise("n")


def _pick(digest: Column, at: int, words: list[str]) -> Column:
    number = F.conv(F.substring(digest, at, 6), 16, 10).cast("int")
    return F.get(F.array(*map(F.lit, words)), F.pmod(number, F.lit(len(words))))


def _surrogate(key: str) -> Column:
    """The surrogate of (kind, entity, gender) for one attempt, from a keyed digest.

    Phone and card numbers are digits only here and take each mention's format
    later. A card's last digit makes its Luhn sum right.
    """
    digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "entity", "attempt", F.lit(key)), 256)
    digits = F.translate(digest, "abcdef", "135790")
    longer = F.greatest(F.col("attempt") - SAME_LENGTH_ATTEMPTS, F.lit(0))
    size = F.char_length("entity")
    byte = lambda at: F.conv(F.substring(digest, at, 4), 16, 10).cast("int")
    email = F.concat(F.translate(F.substring(digest, 1, 8), "0123456789", "ghijkmnpqr"), F.lit("."), F.substring(digits, 9, 4), F.repeat(F.lit("0"), longer), F.lit("@example.org"))
    ip = F.concat_ws(".", 1 + F.pmod(byte(1), F.lit(223)), *(F.pmod(byte(at), F.lit(256)) for at in (5, 9, 13)))
    body = F.concat(F.substring("entity", 1, 1), F.substring(digits, 2, 14))
    luhn = sum((F.pmod(d * 2, F.lit(10)) + F.floor(d * 2 / 10) if i % 2 == 0 else d) for i in range(15) for d in [F.substring(body, i + 1, 1).cast("int")])
    card = F.concat(body, F.pmod(10 - F.pmod(luhn, F.lit(10)), F.lit(10)).cast("string"))
    phone = F.concat(F.substring("entity", 1, 1), F.substr(digits, F.lit(2), size - 1 + longer))

    def person(script: str) -> Column:
        given = F.when(F.col("gender") == "m", _pick(digest, 1, GIVEN[script]["m"])).when(F.col("gender") == "f", _pick(digest, 1, GIVEN[script]["f"])).otherwise(_pick(digest, 1, GIVEN[script]["n"]))
        family = F.initcap(F.concat(*(_pick(digest, at, SYLLABLES[script]) for at in (7, 13, 19)), F.repeat(_pick(digest, 25, SYLLABLES[script]), longer)))
        return F.when(F.col("entity").contains(" "), F.concat_ws(" ", given, family)).otherwise(family)

    name = F.when(F.col("entity").rlike(r"\p{IsCyrillic}"), person("cyrillic")).otherwise(person("latin"))
    kind = F.col("kind")
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "card", card).when(kind == "phone", phone).otherwise(name)


def assign_surrogates(entities: DataFrame, key: str, max_attempts: int = 64) -> DataFrame:
    """``entities`` (kind, entity, gender), one row each, with a surrogate no other entity has.

    A surrogate also never equals a real entity. Where two entities get the
    same one, the first by name keeps it and the others try again with the next
    attempt number; assigned ones stay, so each round only handles the clashes.
    The same key gives the same surrogates for the same entities.
    """
    real = entities.select(F.col("kind").alias("_kind"), F.col("entity").alias("_real"))
    done, open_ = None, entities
    for attempt in range(max_attempts):
        tried = open_.withColumn("attempt", F.lit(attempt)).withColumn("surrogate", _surrogate(key))
        taken = real if done is None else real.unionByName(done.select(F.col("kind").alias("_kind"), F.lower("surrogate").alias("_real")))
        free = tried.join(taken, (F.col("kind") == F.col("_kind")) & (F.lower("surrogate") == F.col("_real")), "left_anti")
        first = free.groupBy("kind", F.lower("surrogate").alias("_s")).agg(F.min("entity").alias("_first")).withColumnRenamed("kind", "_k")
        won = free.join(first, (F.col("kind") == F.col("_k")) & (F.lower("surrogate") == F.col("_s")) & (F.col("entity") == F.col("_first")), "left_semi")
        won = stage(won.select("kind", "entity", "gender", "surrogate"), "surrogates")
        done = won if done is None else done.unionByName(won)
        open_ = stage(open_.join(won, ["kind", "entity"], "left_anti"), "open_entities")
        if open_.isEmpty():
            return done
    raise RuntimeError(f"{open_.count()} entities have no free surrogate after {max_attempts} attempts")


def _in_format(kind: Column, value: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate as this mention is written: digits between its own signs, a name after its own title and as short."""
    signs = F.split(value, r"\d", -1)
    digits = F.array_join(F.zip_with(signs, F.split(surrogate, "(?<=.)(?=.)"), lambda a, b: F.concat(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit("")))), "")
    title = F.regexp_extract(value, rf"^(?:{TITLE}\.? )++", 0)
    at = F.array_position(F.split(entity, " "), _entity(kind, value)).cast("int")
    name = F.when(at > 0, F.get(F.split(surrogate, " "), at - 1)).otherwise(surrogate)
    return F.when(kind.isin("card", "phone"), digits).when(kind == "person", F.concat(title, name)).otherwise(surrogate)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, text with surrogates, n_replaced.

    E-mail addresses, IPv4 addresses, payment cards, international phone
    numbers and names after a title are replaced, and these names also where
    they stand in the same text without title or in part; a part that is one of
    ORDINARY, such as a month, is only replaced after a title. Mentions of one entity
    get one surrogate in every document, and different entities different ones;
    a part of a name gets the same part of the surrogate.
    Texts without a mention, null and empty ones included, pass unchanged and
    are not shuffled.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    hit = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    clean = own.where(~hit).withColumn("n_replaced", F.lit(0))
    # Equal rows have equal mentions, so id and text together name a row.
    place = F.sha2(F.concat_ws("\x1f", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text"), 256)
    # Written once, so that patterns are only built and run for texts with a mention.
    dirty = stage(own.where(hit).withColumn("place", place).withColumn("pattern", _pattern(F.col("text"))), "texts_with_mentions")
    values = F.regexp_extract_all("text", "pattern", F.lit(0))
    found = dirty.select("place", values.alias("values")).select("place", F.posexplode("values").alias("pos", "value")).distinct()
    found = found.withColumn("kind", _kind(F.col("value")))
    found = stage(found.withColumn("entity", _entity(F.col("kind"), F.col("value"))), "found")
    people = F.col("kind") == "person"
    mentions = stage(found.where(~people).unionByName(_join_short_forms(found.where(people))), "mentions")
    gender = F.when(F.col("kind") == "person", _gender(F.col("value")))
    entities = stage(mentions.groupBy("kind", "entity").agg(F.coalesce(F.min(gender), F.lit("n")).alias("gender")), "entities")
    named = mentions.join(assign_surrogates(entities, key).select("kind", "entity", "surrogate"), ["kind", "entity"])
    written = named.select("place", F.struct("pos", _in_format(*map(F.col, ("kind", "value", "entity", "surrogate"))).alias("new")).alias("m"))
    by_row = written.groupBy("place").agg(F.array_sort(F.collect_list("m")).alias("m"))
    between = F.split("text", F.col("pattern"), -1)
    text = F.array_join(F.zip_with(between, F.col("m.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = dirty.join(by_row, "place").select("doc_id", text.alias("text"), F.size("m").alias("n_replaced"))
    return clean.unionByName(changed)


def documents_with_surrogates(spark: SparkSession, folder: str, key: str = "corpus-release") -> DataFrame:
    """Every document with its personal data replaced. Give a secret ``key`` to keep the mapping from being rebuilt."""
    return replace_personal_data(read_documents(spark, folder), key)
