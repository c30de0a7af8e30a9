SELECT score_id, churn_probability,
       CASE WHEN churn_probability IS NULL OR CAST(churn_probability AS VARCHAR) = 'nan' THEN NULL
            WHEN churn_probability > 0.5 THEN 1 ELSE 0 END AS churn_prediction,
       CASE WHEN churn_probability IS NULL OR CAST(churn_probability AS VARCHAR) = 'nan' THEN NULL
            WHEN churn_probability > 0.6 THEN 'High' WHEN churn_probability > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM churn_scores
