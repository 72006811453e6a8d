-- The readable raw messages after the standard rules.
SELECT * REPLACE (
    if(event_type = 'init', upper(replace(platform, 'ß', 'SS')), platform) AS platform,
    if(event_type = 'init', coalesce(MAP {
        'PT': 'Portugal', 'US': 'United States', 'GB': 'United Kingdom', 'DE': 'Germany', 'BR': 'Brazil',
        'FR': 'France', 'ES': 'Spain', 'IT': 'Italy', 'CA': 'Canada', 'AU': 'Australia'
    }[country], country), country) AS country
)
FROM raw_events
WHERE readable
