WITH {enriched}
SELECT * FROM enriched WHERE sub_type <> 'Waste'
