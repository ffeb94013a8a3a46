-- uses: generation_feed
SELECT DISTINCT * FROM generation_feed
