-- uses: scores_after_feed
SELECT * EXCLUDE (computed_at, churn_score, risk_class), computed_at FROM scores_after_feed
