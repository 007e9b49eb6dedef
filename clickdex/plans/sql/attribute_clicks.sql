SELECT impression_id, referrer, ad_id, clicks, has_impression FROM attributed
