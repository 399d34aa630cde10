-- The number of orders on the latest day that has any.
-- uses: daily_revenue
SELECT nb_commandes_jour AS nb_orders FROM daily_revenue QUALIFY jour = max(jour) OVER ()
