WITH {{named_videos}}
SELECT strftime(axis.month, '%Y%m')::INT AS published_month, strftime(axis.month, '%b %Y') AS publishedmonthyear,
    count(*) FILTER (channel_name = 'Orvanti Daily') AS orvanti_daily,
    count(*) FILTER (channel_name = 'Quelbrin News') AS quelbrin_news,
    count(*) FILTER (channel_name = 'Tazmiro Markets') AS tazmiro_markets,
    count(*) FILTER (channel_name = 'Hulvessa Live') AS hulvessa_live,
    count(*) FILTER (channel_name = 'Drenkalo Report') AS drenkalo_report
FROM generate_series(DATE '2024-02-01', DATE '2025-01-01', INTERVAL 1 MONTH) axis(month)
LEFT JOIN named_videos ON date_trunc('month', published_date) = axis.month AND published_date >= DATE '2024-02-29'
GROUP BY axis.month ORDER BY axis.month
