-- Accepted records with the labels of their input's earliest accepted answer, whatever its day.
WITH inputs AS (
    SELECT path, position, scraped_date, repo_name,
           [repo_name, description_text, language_text, topics_text, readme_text] AS input
    FROM ({render_prompts})
),
answers AS (
    SELECT i.input, arg_min({{'tools': a.tools, 'category': a.category, 'maturity': a.maturity,
                             'confidence': a.confidence, 'use_case': a.use_case}}, i.scraped_date) AS found
    FROM inputs AS i JOIN ({accepted_answers}) AS a USING (scraped_date, repo_name)
    WHERE NOT a.rejected
    GROUP BY i.input
)
SELECT r.scraped_date, r.path, r.position, r.repo_name, r.language, r.stars_today, r.topics,
       found.tools AS model_tools, found.category AS category, found.maturity AS maturity,
       found.confidence AS confidence, found.use_case AS use_case
FROM ({conformed_records}) AS r JOIN inputs AS i USING (path, position) JOIN answers USING (input)
