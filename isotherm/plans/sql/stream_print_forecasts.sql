-- uses: scored_features
SELECT * FROM scored_features
