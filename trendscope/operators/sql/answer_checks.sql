-- The latest answer of each (day, repo), its labels when it passes the signal schema,
-- and the first failing check otherwise.
WITH latest AS (
    SELECT scraped_date, repo_name, response_id, response, error
    FROM (
        SELECT *, row_number() OVER (PARTITION BY scraped_date, repo_name
                                     ORDER BY called_at DESC, response_id DESC) AS attempt_rank
        FROM model_responses
    )
    WHERE attempt_rank = 1
),
docs AS (
    SELECT *, CASE WHEN json_valid(response) THEN response END AS doc FROM latest
),
fields AS (
    SELECT *,
           json_type(doc) AS doc_type,
           json_type(doc, '$.category') AS category_type, json_extract_string(doc, '$.category') AS category_text,
           json_type(doc, '$.maturity') AS maturity_type, json_extract_string(doc, '$.maturity') AS maturity_text,
           json_type(doc, '$.confidence') AS confidence_type, json_extract_string(doc, '$.confidence') AS confidence_text,
           json_type(doc, '$.use_case') AS use_case_type, json_extract_string(doc, '$.use_case') AS use_case_text,
           json_type(doc, '$.tools') AS tools_type
    FROM docs
),
valued AS (
    SELECT *,
           CASE WHEN confidence_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(confidence_text AS DOUBLE)
                WHEN confidence_type = 'VARCHAR' THEN TRY_CAST(trim(confidence_text) AS DOUBLE) END AS confidence_value,
           CASE WHEN tools_type IS NULL THEN CAST([] AS VARCHAR[])
                WHEN tools_type = 'ARRAY'
                     AND len(list_filter(json_type(CASE WHEN tools_type = 'ARRAY' THEN doc END, '$.tools[*]'),
                                         lambda t: t <> 'VARCHAR')) = 0
                THEN json_extract_string(CASE WHEN tools_type = 'ARRAY' THEN doc END, '$.tools[*]') END AS tools_value
    FROM fields
),
checked AS (
    SELECT *,
           CASE WHEN error IS NOT NULL THEN 'call raised: ' || error
                WHEN response IS NULL THEN 'no response text'
                WHEN doc IS NULL THEN 'response is not JSON'
                WHEN doc_type <> 'OBJECT' THEN 'response is not a JSON object'
                WHEN NOT coalesce(category_type = 'VARCHAR'
                                  AND category_text IN ('AI/ML', 'Data', 'DevOps', 'Web', 'Security', 'Mobile', 'Other'), false)
                    THEN 'category is not an allowed value'
                WHEN NOT coalesce(maturity_type = 'VARCHAR'
                                  AND maturity_text IN ('emerging', 'growing', 'mainstream', 'declining'), false)
                    THEN 'maturity is not an allowed value'
                WHEN confidence_value IS NULL THEN 'confidence is not a number'
                WHEN NOT (confidence_value >= 0 AND confidence_value <= 1) THEN 'confidence is outside [0, 1]'
                WHEN use_case_type IS DISTINCT FROM 'VARCHAR' THEN 'use_case must be a string'
                WHEN tools_value IS NULL THEN 'tools must be a list of strings'
           END AS reason
    FROM valued
)
SELECT scraped_date, repo_name, response_id, response, error,
       CASE WHEN reason IS NULL THEN tools_value END AS tools,
       CASE WHEN reason IS NULL THEN category_text END AS category,
       CASE WHEN reason IS NULL THEN maturity_text END AS maturity,
       CASE WHEN reason IS NULL THEN confidence_value END AS confidence,
       CASE WHEN reason IS NULL THEN use_case_text END AS use_case,
       reason
FROM checked
