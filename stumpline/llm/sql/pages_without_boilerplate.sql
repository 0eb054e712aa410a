WITH stripped AS (
    SELECT page_id,
        nullif(lower(regexp_extract(url, '^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)', 1))
            .regexp_replace('^www\.|\.$', '', 'g'), '') AS host,
        html.regexp_replace('(?is)<!--.*?(-->|$)|' || array_to_string(
                ['<' || tag || '\b.*?(</' || tag || '\s*>|$)' FOR tag IN ['script', 'style', 'template', 'noscript']],
                '|'), '', 'g')
            .regexp_replace('(?i)</?(address|article|aside|blockquote|body|br|caption|dd|details|div|dl|dt|fieldset'
                || '|figcaption|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|option|p|pre|section|summary'
                || '|table|td|th|title|tr|ul)([\s/][^<>]*)?>', chr(10), 'g')
            .regexp_replace('<[a-zA-Z/!?][^<>]*>', '', 'g')
            .replace('&nbsp;', ' ').replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
            .replace('&apos;', '''').replace('&#39;', '''').replace('&copy;', '©').replace('&middot;', '·')
            .replace('&amp;', '&') AS plain
    FROM pages
), split_up AS (
    SELECT page_id, host, count(*) OVER (PARTITION BY host) AS total,
        list_filter([trim(line, E' \t\r\f' || chr(11)) FOR line IN split(plain, chr(10))], lambda line: line <> '') AS lines
    FROM stripped
), boilerplate AS (
    SELECT host, list(line) AS unwanted
    FROM (
        SELECT host, line FROM (SELECT host, total, unnest(list_distinct(lines)) AS line FROM split_up)
        GROUP BY host, line, total HAVING count(*) >= 3 AND 20 * count(*) > total)
    GROUP BY host
), judged AS (
    SELECT *, list_filter(lines, lambda line: NOT coalesce(list_contains(unwanted, line), false)) AS wanted
    FROM split_up LEFT JOIN boilerplate USING (host)
)
SELECT page_id, host, if(len(wanted) = 0, '', array_to_string(wanted, chr(10))) AS text,
    coalesce(len(lines), 0) AS n_lines, coalesce(len(lines) - len(wanted), 0) AS n_dropped
FROM judged
