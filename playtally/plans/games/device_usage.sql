SELECT platform, device, count(*) AS appearances, count(DISTINCT user_id) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY platform) AS platform_share
FROM match_sides
WHERE device IS NOT NULL
GROUP BY platform, device
