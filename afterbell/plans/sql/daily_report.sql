WITH regime AS ${market_regime},
lines(section, item, place, value) AS (
    SELECT 'market_regime', as_of::VARCHAR, NULL::INT, median_ret_20 FROM regime
    UNION ALL SELECT 'top_movers', side || ':' || ticker, place, ret_1 FROM ${top_movers}
    UNION ALL SELECT 'volume_anomalies', ticker, place, volume_z FROM ${volume_anomalies}
    UNION ALL SELECT 'near_52_week_extremes', side || ':' || ticker, place, range_pos
              FROM ${near_52_week_extremes}
    UNION ALL SELECT 'top_institutional_flows', concat_ws(':', investor, side, ticker), place,
                     net_shares
              FROM ${top_institutional_flows} WHERE investor = 'foreign'
    UNION ALL SELECT 'joint_buying', ticker, place, foreign_net FROM ${joint_buying}
    UNION ALL SELECT 'active_flow_streaks', ticker, place, foreign_streak
              FROM ${active_flow_streaks}
    UNION ALL SELECT 'momentum_ranking', ticker, place, momentum_score FROM ${momentum_ranking}
    UNION ALL SELECT 'mean_reversion_candidates', ticker, place, mean_reversion_score
              FROM ${mean_reversion_candidates}
    UNION ALL SELECT 'holdings_valuation', portfolio_id || ':' || ticker, NULL, unrealized_pnl
              FROM ${holdings_valuation}
    UNION ALL SELECT 'portfolio_totals', portfolio_id::VARCHAR, NULL, market_value
              FROM ${portfolio_totals}
    UNION ALL SELECT 'watchlist_features', ticker, NULL, close FROM ${watchlist_features}
    UNION ALL SELECT 'data_health', dataset, NULL, stale_days FROM ${data_health}
)
SELECT (SELECT as_of FROM regime) AS report_date, (SELECT label FROM regime) AS regime, * FROM lines
