"""Enrichment: raw records -> model prompts -> validated labels -> signal rows.

Each step marks bad input with an ``error``/``reason`` column instead of
failing the job, so one bad record or answer never stops a large run, and the
rejects can be queried.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..schemas import CATEGORIES, MATURITY_TIERS, RAW_REPO_COLUMNS, README_SNIPPET_CHARS
from ..sources.snapshot_files import STATUS_OK, snapshot_records

# --- raw records ----------------------------------------------------------------------


def _first_error(checks: list[tuple[Column, str]]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    out = None
    for ok, message in checks:
        out = F.when(~ok, F.lit(message)) if out is None else out.when(~ok, F.lit(message))
    return out


def _optional_string(v: Column) -> Column:
    return J.is_absent(v) | J.is_null(v) | J.is_string(v)


def conform_records(records: DataFrame) -> DataFrame:
    """Enforce the raw repo record schema on a ``value`` variant column.

    Accepted when the record is an object and: ``repo_name`` is a string;
    ``description``, ``language`` and ``url`` are strings, null or absent;
    ``stars_today`` is an integer, a whole-number float or an integer string
    (absent gives 0); ``stars_total`` likewise (null or absent give NULL);
    ``topics`` is an array of strings (absent gives ``[]``); ``readme_snippet``
    is a string (absent gives ``''``). Extra keys are ignored. Rejected rows get
    an ``error`` and NULL fields.
    """
    v = F.col("value")
    f = {name: J.field(v, name) for name in RAW_REPO_COLUMNS}
    stars_today = J.whole_number(f["stars_today"], "int")
    stars_total = J.whole_number(f["stars_total"], "long")
    error = F.when(~F.coalesce(J.is_object(v), F.lit(False)), F.lit("record is not an object")).otherwise(
        _first_error(
            [
                (J.is_string(f["repo_name"]) & f["repo_name"].isNotNull(), "repo_name must be a string"),
                (_optional_string(f["description"]), "description must be a string or null"),
                (_optional_string(f["language"]), "language must be a string or null"),
                (J.is_absent(f["stars_today"]) | stars_today.isNotNull(), "stars_today must be an integer"),
                (
                    J.is_absent(f["stars_total"]) | J.is_null(f["stars_total"]) | stars_total.isNotNull(),
                    "stars_total must be an integer or null",
                ),
                (J.is_absent(f["topics"]) | J.is_string_array(f["topics"]), "topics must be a list of strings"),
                (_optional_string(f["url"]), "url must be a string or null"),
                (
                    J.is_absent(f["readme_snippet"]) | J.is_string(f["readme_snippet"]),
                    "readme_snippet must be a string",
                ),
            ]
        )
    )
    ok = error.isNull()
    values = {
        "repo_name": J.as_string(f["repo_name"]),
        "description": J.as_string(f["description"]),
        "language": J.as_string(f["language"]),
        "stars_today": F.coalesce(stars_today, F.lit(0)).cast("int"),
        "stars_total": stars_total,
        "topics": F.coalesce(J.string_array(f["topics"]), F.array().cast("array<string>")),
        "url": J.as_string(f["url"]),
        "readme_snippet": F.coalesce(J.as_string(f["readme_snippet"]), F.lit("")),
    }
    keep = [c for c in records.columns if c not in ("value", "status")]
    return records.withColumn("error", error).select(
        *keep,
        *[F.when(F.col("error").isNull(), col).alias(name) for name, col in values.items()],
        "error",
        "value",
    )


def dated_ok_records(files: DataFrame) -> DataFrame:
    """Records of dated files whose body is a non-empty JSON array."""
    return snapshot_records(files.where(F.col("dated"))).where(F.col("status") == STATUS_OK)


def conform_raw(files: DataFrame) -> DataFrame:
    """One row per record of a dated ok file, with the conformed fields or an error."""
    return ok_records(conform_files(files))


def ok_records(conformed_files: DataFrame) -> DataFrame:
    """The records of ``conform_files`` rows, without those of empty and corrupt files."""
    return conformed_files.where(F.col("file_status") == STATUS_OK).drop("file_status")


def conform_files(files: DataFrame) -> DataFrame:
    """Like ``conform_raw``, with one more row for each empty or corrupt dated file,
    which ``file_status`` tells apart. One parse thus serves all later steps."""
    records = snapshot_records(files.where(F.col("dated"))).withColumnRenamed("status", "file_status")
    return conform_records(records).select(
        "scraped_date",
        "path",
        "file_status",
        F.col("position").cast("int").alias("position"),
        *RAW_REPO_COLUMNS,
        "error",
    )


def raw_rejects(files: DataFrame) -> DataFrame:
    """Quarantine of records that fail the raw schema, with the record text."""
    out = conform_records(dated_ok_records(files)).where(F.col("error").isNotNull())
    name = J.field(F.col("value"), "repo_name")
    return out.select(
        "scraped_date",
        "path",
        F.col("position").cast("int").alias("position"),
        F.when(J.is_string(name), J.as_string(name)).alias("repo_name"),
        F.to_json("value").alias("record"),
        F.col("error").alias("reason"),
    )


def accepted_raw(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("error").isNull()).drop("error")


# --- prompts ---------------------------------------------------------------------------

PROMPT_INTRO = (
    "Fill in this record about the repository given as JSON at the end, and answer with the record alone, as JSON:\n"
    "tools: array of strings, names of software that the details mention\n"
    f"category: string, one of {' | '.join(CATEGORIES)}\n"
    f"maturity: string, one of {' | '.join(MATURITY_TIERS)}\n"
    "confidence: number between 0 and 1\n"
    "use_case: string, a single sentence"
)


PROMPT_TEXTS = ["repo_name", "description_text", "language_text", "topics_text", "readme_text"]


def render_prompts(accepted: DataFrame, snippet_chars: int = README_SNIPPET_CHARS) -> DataFrame:
    """The model input of each accepted record, without the record's own fields."""
    asked = with_prompts(accepted, snippet_chars)
    return asked.select("scraped_date", "path", "position", *PROMPT_TEXTS, "snippet_chars", "prompt")


def with_prompts(accepted: DataFrame, snippet_chars: int = README_SNIPPET_CHARS) -> DataFrame:
    """Accepted records with their model input, with placeholders for missing fields.

    The details are embedded as a JSON object, so the prompt is a one-to-one
    function of (repo_name, the four texts, snippet_chars) and holds no date
    or star count: equal records give equal prompts.
    """
    description = F.coalesce(F.nullif(F.col("description"), F.lit("")), F.lit("(none)"))
    language = F.coalesce(F.nullif(F.col("language"), F.lit("")), F.lit("(unknown)"))
    topics = F.when(F.size("topics") > 0, F.array_join("topics", ", ")).otherwise(F.lit("(none)"))
    readme = F.when(F.col("readme_snippet") == "", F.lit("(no README)")).otherwise(F.col("readme_snippet"))
    texts = accepted.select(
        *accepted.columns,
        description.alias("description_text"),
        language.alias("language_text"),
        topics.alias("topics_text"),
        readme.alias("readme_text"),
        F.lit(int(snippet_chars)).alias("snippet_chars"),
    )
    details = F.to_json(
        F.struct(
            F.col("repo_name").alias("name"),
            F.col("description_text").alias("description"),
            F.col("language_text").alias("language"),
            F.col("topics_text").alias("topics"),
            F.col("snippet_chars").alias("readme_chars_shown"),
            F.col("readme_text").alias("readme"),
        )
    )
    return texts.withColumn("prompt", F.concat(F.lit(PROMPT_INTRO + "\nRepository: "), details))


def distinct_prompts(prompts: DataFrame) -> DataFrame:
    """Distinct model inputs with how many records and days share each.

    At temperature zero equal inputs need one model call, so this is the
    number of calls a run really needs.
    """
    return prompts.groupBy(*PROMPT_TEXTS).agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("scraped_date").alias("n_days")
    )


ANSWER_JSON_SCHEMA = json.dumps(
    {
        "type": "object",
        "properties": {
            "tools": {"type": "array", "items": {"type": "string"}},
            "category": {"type": "string", "enum": CATEGORIES},
            "maturity": {"type": "string", "enum": MATURITY_TIERS},
            "confidence": {"type": "number", "minimum": 0, "maximum": 1},
            "use_case": {"type": "string"},
        },
        "required": ["category", "maturity", "confidence", "use_case"],
    }
)


def labelling_requests(prompts: DataFrame) -> DataFrame:
    """One request per distinct model input: its texts, how many records share it,
    the prompt, and the JSON Schema that binds the answer."""
    requests = prompts.groupBy(*PROMPT_TEXTS).agg(
        F.count(F.lit(1)).alias("n_records"), F.any_value("prompt").alias("prompt")
    )
    return requests.withColumn("answer_schema", F.lit(ANSWER_JSON_SCHEMA))


# --- model answers --------------------------------------------------------------------


def latest_answers(model_responses: DataFrame, keys: tuple[str, ...] = ("scraped_date", "repo_name")) -> DataFrame:
    """The answer of each (day, repo), or other ``keys``: the call with the greatest
    ``called_at`` (ties: greatest ``response_id``); earlier calls are superseded retries."""
    latest = model_responses.groupBy(*keys).agg(
        F.max_by(
            F.struct("response_id", "response", "error", "called_at"),
            F.struct("called_at", "response_id"),
        ).alias("a")
    )
    return latest.select(*keys, "a.response_id", "a.response", "a.error", "a.called_at")


def validate_responses(answers: DataFrame) -> DataFrame:
    """Parse and check model answers held in ``response``/``error`` columns.

    Accepted when the call did not raise and the response is one JSON object
    whose category and maturity are in the label lists (exact case), whose
    confidence is a number (or numeric string) in [0, 1], whose use_case is a
    string and whose tools are absent (giving ``[]``) or an array of strings.
    Adds tools, category, maturity, confidence (double), use_case and reason.
    """
    parsed = F.try_parse_json(F.col("response"))
    g = {k: J.field(parsed, k) for k in ("tools", "category", "maturity", "confidence", "use_case")}
    confidence = J.number_value(g["confidence"])
    reason = (
        F.when(F.col("error").isNotNull(), F.concat(F.lit("call raised: "), F.col("error")))
        .when(F.col("response").isNull(), F.lit("no response text"))
        .when(parsed.isNull(), F.lit("response is not JSON"))
        .when(~J.is_object(parsed), F.lit("response is not a JSON object"))
        .when(
            ~(J.is_string(g["category"]) & J.as_string(g["category"]).isin(CATEGORIES)),
            F.lit("category is not an allowed value"),
        )
        .when(
            ~(J.is_string(g["maturity"]) & J.as_string(g["maturity"]).isin(MATURITY_TIERS)),
            F.lit("maturity is not an allowed value"),
        )
        .when(confidence.isNull(), F.lit("confidence is not a number"))
        .when(~((confidence >= 0.0) & (confidence <= 1.0)), F.lit("confidence is outside [0, 1]"))
        .when(~J.is_string(g["use_case"]), F.lit("use_case must be a string"))
        .when(~(J.is_absent(g["tools"]) | J.is_string_array(g["tools"])), F.lit("tools must be a list of strings"))
    )
    accepted = reason.isNull()
    return answers.withColumn("reason", reason).select(
        *answers.columns,
        F.when(accepted, F.coalesce(J.string_array(g["tools"]), F.array().cast("array<string>"))).alias("tools"),
        F.when(accepted, J.as_string(g["category"])).alias("category"),
        F.when(accepted, J.as_string(g["maturity"])).alias("maturity"),
        F.when(accepted, confidence).alias("confidence"),
        F.when(accepted, J.as_string(g["use_case"])).alias("use_case"),
        "reason",
    )


def validate_signals(model_responses: DataFrame) -> DataFrame:
    """One row per (day, repo) answer: the validated labels, or a reason."""
    checked = validate_responses(latest_answers(model_responses))
    return checked.select(
        "scraped_date", "repo_name", "tools", "category", "maturity", "confidence", "use_case", "reason"
    )


def response_rejects(model_responses: DataFrame) -> DataFrame:
    """Quarantine of answers that raised or failed validation, as stored."""
    checked = validate_responses(latest_answers(model_responses))
    return checked.where(F.col("reason").isNotNull()).select(
        "scraped_date", "repo_name", "response_id", "response", "error", "reason"
    )


def reject_reasons(model_responses: DataFrame) -> DataFrame:
    """Per day and reject reason: how many answers were rejected, to watch model
    quality between runs. A raised call counts under ``call raised`` (its
    message is kept in ``response_rejects``)."""
    rejects = response_rejects(model_responses)
    reason = F.when(F.col("error").isNotNull(), F.lit("call raised")).otherwise(F.col("reason"))
    return rejects.groupBy("scraped_date", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("answers")
    )


# --- signal rows ------------------------------------------------------------------------


def fallback_tool_list(model_tools: Column, language: Column, topics: Column, repo_name: Column) -> Column:
    """The model's tools; else [language]; else the first 3 topics; else the
    part of the name after its last ``/``. Every repo names at least one tool."""
    return (
        F.when(F.size(model_tools) > 0, model_tools)
        .when(language.isNotNull() & (language != ""), F.array(language))
        .when(F.size(topics) > 0, F.slice(topics, 1, 3))
        .otherwise(F.array(F.substring_index(repo_name, "/", -1)))
    )


def label_records(accepted: DataFrame, model) -> DataFrame:
    """Accepted records with the model's ``response`` or ``error``. The records'
    fields travel with their prompts, so no join has to bring them back."""
    return model.answer(with_prompts(accepted)).select(*accepted.columns, "response", "error")


def accepted_labels(validated: DataFrame) -> DataFrame:
    """Records whose answer passed ``validate_responses``, with its labels."""
    return validated.where(F.col("reason").isNull()).withColumnRenamed("tools", "model_tools")


def fallback_tools(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        "scraped_date",
        "path",
        "position",
        "repo_name",
        fallback_tool_list(F.col("model_tools"), F.col("language"), F.col("topics"), F.col("repo_name")).alias(
            "tools"
        ),
    )


def assemble_signals(labelled: DataFrame) -> DataFrame:
    """Signal rows: the raw name, stars and language with the model's labels."""
    tools = fallback_tool_list(F.col("model_tools"), F.col("language"), F.col("topics"), F.col("repo_name"))
    return labelled.select(
        "scraped_date",
        "repo_name",
        F.coalesce(F.col("stars_today"), F.lit(0)).cast("int").alias("stars_today"),
        "language",
        "category",
        tools.alias("tools"),
        "maturity",
        F.coalesce(F.col("confidence"), F.lit(0.0)).cast("float").alias("confidence"),
        F.coalesce(F.col("use_case"), F.lit("")).alias("use_case"),
    )
