SELECT feed_order, code AS requested FROM measures
