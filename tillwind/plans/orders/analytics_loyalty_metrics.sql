-- uses: loyalty_metrics
SELECT * FROM loyalty_metrics
